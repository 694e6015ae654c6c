import hashlib
import os
import re

from shopvalue.llm.decontamination import WINDOW_WORDS, BenchmarkWindows, benchmark_overlap, drop_contaminated
from tests.llm.texts import by_id, documents, sample_documents

PASSAGE = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron"


def _words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _expected(text, items):
    words, hit, ids = _words(text), set(), set()
    for item_id, item in items:
        own = _words(item)
        n = min(WINDOW_WORDS, len(own))
        windows = {tuple(own[k:k + n]) for k in range(len(own) - n + 1)} if n else set()
        for k in range(len(words) - n + 1 if n else 0):
            if tuple(words[k:k + n]) in windows:
                hit.update(range(k, k + n))
                ids.add(str(item_id))
    digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
    return len(words), len(hit), len(ids), digest, bool(hit) and 20 * len(hit) >= len(words)


def _compare(frame, docs, items):
    got = frame.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated").collect()
    texts = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    want = sorted(((i, *_expected(t, items)) for i, t in texts), key=repr)
    assert sorted((tuple(r) for r in got), key=repr) == want


def test_overlap_of_odd_rows(spark):
    items = [(1, PASSAGE), (2, "Short-item, two"), (3, None), (4, "..."), (10, PASSAGE.upper()), (5, "x " * 20)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, [
        None, "", PASSAGE, PASSAGE.replace(" ", "--").title(), "noise " * 400 + PASSAGE, "a short ITEM two b",
        "short item", "two short item", "x " * 100, PASSAGE[:40], "alpha beta gamma delta", "short", "item two"],
        extra=[(2, PASSAGE, None, None, None), (None, PASSAGE, None, None, None)])
    _compare(benchmark_overlap(docs, benchmark), docs, items)
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {0, 1, 4, 6, 7, 9, 10, 11, 12}


def test_empty_tables(spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_overlap(documents(spark, []), benchmark).count() == 0
    row = benchmark_overlap(documents(spark, ["some text"]), benchmark).first()
    assert (row["n_words"], row["n_hit"], row["contaminated"]) == (2, 0, False)


def test_spans_cover_the_passage(spark):
    benchmark = spark.createDataFrame([(1, PASSAGE)], "item_id long, text string")
    text = "ÄÖ before " + PASSAGE + " after"
    (span,) = benchmark_overlap(documents(spark, [text]), benchmark).first()["hit_spans"]
    assert text.encode()[span["start"]:span["end"]].decode() == PASSAGE


def test_sample_tables_agree_with_brute_force(spark):
    docs = sample_documents(spark, "sf0.001")
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    _compare(benchmark_overlap(docs, benchmark), docs, [tuple(r) for r in benchmark.select("item_id", "text").collect()])


def test_a_benchmark_in_several_passes(spark, monkeypatch):
    long = PASSAGE.split() + [f"w{k}" for k in range(20)]
    items = [(k, " ".join(long[k:k + 15])) for k in range(0, 20, 3)] + [(40, "short item"), (41, None), (42, PASSAGE)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, [None, "", " ".join(long), "x " * 900 + " ".join(long[3:18]), "a short item", "clean text"],
                     extra=[(2, " ".join(long), None, None, None), (None, PASSAGE, None, None, None), (5, "clean text", None, None, None)])
    whole = benchmark_overlap(docs, benchmark)
    kept = drop_contaminated(docs, benchmark)
    monkeypatch.setattr("shopvalue.llm.decontamination.SET_CHARS", 300)
    passes = benchmark_overlap(docs, benchmark)
    _compare(passes, docs, items)
    assert sorted(map(str, passes.collect())) == sorted(map(str, whole.collect()))
    assert sorted(map(str, drop_contaminated(docs, benchmark).collect())) == sorted(map(str, kept.collect()))


def test_a_set_takes_few_bytes_for_each_character():
    text = " ".join(f"word{k * 7919 % 100_003}" for k in range(300_000))
    windows = BenchmarkWindows([(1, text)])
    arrays = [windows.data, windows.starts, windows.ends, *(a for found in windows.windows.values() for a in found[:2])]
    assert sum(a.nbytes for a in arrays) < 6 * len(text)
