import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from shopvalue.llm import language_model as lm
from tests.llm.texts import documents, sample_documents


def _tokens(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


def _check(docs):
    learned = docs.filter(lm.training(docs["doc_id"]))
    got = lm.score_texts(docs, lm.fit_language_model(learned)).collect()
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    counts = Counter(t for i, x in rows if zlib.crc32(str("" if i is None else i).encode()) % 5 != 1 for t in _tokens(x))
    total = sum(counts.values())
    want = Counter()
    for i, text in rows:
        tokens = _tokens(text)
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens)
        want[i, len(tokens), sum(counts[t] > 0 for t in tokens), total, f"{base:.4f}"] += 1
    assert Counter((r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], f"{r['base_score']:.4f}") for r in got) == want
    assert all(r["score"] <= 0 for r in got)
    return got


@pytest.mark.parametrize("frequent", [4, 1 << 16])
def test_odd_texts(spark, monkeypatch, frequent):
    monkeypatch.setattr(lm, "FREQUENT_WORDS", frequent)
    texts = [None, "", "One two", "one TWO three", "one two", "w " * 9000, "é É é"] * 3
    _check(documents(spark, texts, extra=[(2, "One two", None, None, None), (2, "other", None, None, None), (None, "one", None, None, None)]))


def test_an_empty_table(spark):
    assert lm.score_texts(documents(spark, []), lm.fit_language_model(documents(spark, []))).count() == 0
    assert lm.score_texts(documents(spark, ["a b"]), lm.fit_language_model(documents(spark, []))).first()["n_tokens"] == 3


def test_the_model_beats_word_frequencies_on_held_out_texts(spark):
    rows = [r for r in _check(sample_documents(spark, "sf0.01")) if zlib.crc32(str(r["doc_id"]).encode()) % 5 == 1]
    assert sum(r["score"] for r in rows) > sum(r["base_score"] for r in rows)


def test_probabilities_after_a_word_sum_to_one_at_most(spark):
    r = np.random.default_rng(1)
    words = [f"w{k}" for k in range(30)]
    texts = [" ".join(r.choice(words, 40, p=np.arange(1, 31) / 465)) for _ in range(60)]
    model = lm.fit_language_model(documents(spark, texts))
    known, counts = model.frequent
    plain = (counts + 0.5) / (model.tokens + 0.5 * (model.distinct + 1))
    for before, n in zip(known, counts):
        seen = model.pairs(0).counts(lm.pair_hashes(np.full(len(known), before), known))
        total = ((seen + lm.SMOOTHING * plain) / (n + lm.SMOOTHING)).sum()
        assert 0.6 < total <= 1.05  # the filter takes about one pair in a hundred for known


def _exact_scores(texts):
    """What the model would say if its filters made no mistake, from pairs counted one by one."""
    sequences = [_tokens(x) for x in texts]
    words = Counter(w for s in sequences for w in s)
    pairs = Counter(p for s in sequences for p in zip([None, *s], s))
    total = sum(words.values()) + 0.5 * (len(words) + 1)
    level = lambda n: max(c for c in (int(2 ** (k / 2)) for k in range(60)) if c <= n) if n else 0

    def score(text):
        s = _tokens(text)
        return sum(math.log10((level(pairs[a, b]) + lm.SMOOTHING * (words[b] + 0.5) / total) / (words[a] + lm.SMOOTHING))
                   for a, b in zip([None, *s], s))
    return score


@pytest.mark.parametrize("pass_bytes", [1 << 30, 20_000])
def test_scores_count_every_pair_in_one_pass_or_several(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr(lm, "SHELF_WORDS", 1 << 10)
    r = np.random.default_rng(2)
    texts = [" ".join(f"w{int(k)}" for k in r.zipf(1.3, 12) % 5000) for _ in range(4000)]
    model = lm.fit_language_model(documents(spark, texts), pass_bytes)
    assert (model.passes > 1) == (pass_bytes < 1 << 30)
    new = ["w1 w1 w2", "never seen", "w2 new w1", "", *texts[:300]]
    exact = _exact_scores(texts)
    off = [x["score"] - exact(new[x["doc_id"]]) for x in lm.score_texts(documents(spark, new), model).collect()]
    # A filter's mistakes only raise a score, and no pair goes missing, however rare.
    assert len(off) == len(new) and min(off) > -1e-6
    assert sum(x < 1e-6 for x in off) > 0.9 * len(off)


def test_rare_words_outside_the_tasks_score_alike(spark, monkeypatch):
    texts = ["a b c", "a b d", "c d e f", "a b c"] * 5 + ["x y", "z"]
    scores = []
    for frequent in (2, 1 << 16):
        monkeypatch.setattr(lm, "FREQUENT_WORDS", frequent)
        docs = documents(spark, texts)
        scores.append({x["doc_id"]: x["score"] for x in lm.score_texts(docs, lm.fit_language_model(docs), smoothing=0.01).collect()})
    assert scores[0] == pytest.approx(scores[1], abs=0.05)
