import os

from tokenizers import Tokenizer

from shopvalue.llm import token_counts
from tests.llm.texts import documents, sample_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [None, "", " ", "\n\n  x", "it's I'LL we've", "a<|endoftext|>b <|endoftext|>", "<|endoftext|><|endoftext|>",
       "日本語 ١٢٣ ½ ﬁ", "\u00a0\u2003 tab\t\t end  ", "🙂🙂 e\u0301", "x" * 5000, " \r\n \x85\x1c a", "1,234.5-6"]


def _compare(docs):
    plain = Tokenizer.from_file(PATH)
    plain.no_truncation()
    want = []
    for doc_id, text in docs.select("doc_id", "text").collect():
        n = len(plain.encode(text or "", add_special_tokens=False).ids)
        want.append((doc_id, len((text or "").encode()), n, n > 1024))
    got = [tuple(r) for r in token_counts.token_counts(docs, PATH).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_odd_texts_count_as_in_the_library(spark):
    _compare(documents(spark, ODD, extra=[(3, "again", None, None, None), (None, "no id", None, None, None)]))
    assert token_counts.token_counts(documents(spark, []), PATH).count() == 0


def test_sample_documents_count_as_in_the_library(spark):
    _compare(sample_documents(spark))


def test_a_full_memory_changes_no_count(monkeypatch):
    monkeypatch.setattr(token_counts, "MAX_KNOWN", 3)
    counter, plain = token_counts.PieceCounter(PATH), Tokenizer.from_file(PATH)
    for text in ["one two three four", "four five", "five one two", "a b c d e f a b"]:
        assert counter.count(text) == len(plain.encode(text).ids)
        assert len(counter.known) <= 8
