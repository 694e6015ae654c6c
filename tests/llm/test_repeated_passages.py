import hashlib
import random

import numpy as np
import pytest

from shopvalue.llm import repeated_passages
from shopvalue.llm.bloom import BloomFilter, build_filter
from shopvalue.llm.repeated_passages import remove_repeats
from tests.llm.texts import documents, sample_documents


def _expected(rows):
    order = lambda i: 2**63 - 1 if i is None else i
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - 49):
            w = data[k:k + 50]
            first[w] = min(first.get(w, 2**63), order(i))
    out = []
    for i, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for k in range(len(data) - 49):
            if first[data[k:k + 50]] < order(i):
                gone[k:k + 50] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        out.append((i, len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=repr)


def _compare(docs):
    got = [tuple(r) for r in remove_repeats(docs).drop("kept").collect()]
    assert sorted(got, key=repr) == _expected([tuple(r) for r in docs.select("doc_id", "text").collect()])


def test_odd_texts(spark):
    r = random.Random(3)
    letters = lambda n: "".join(r.choice("abcdeé ") for _ in range(n))
    shared, other = letters(120), letters(49)
    texts = [None, "", "short", shared, shared, "x" + shared[:60] + "y" + shared[60:], other, other + "z", other + "z",
             "a" * 400, "a" * 300, shared[:70] + letters(30) + shared[20:90], letters(20) + shared + letters(5000), "ab" * 200,
             "b" + "ab" * 60, shared[10:80] + shared[10:80]]
    _compare(documents(spark, texts, extra=[(3, shared[30:], None, None, None), (None, shared, None, None, None),
                                            (None, letters(60), None, None, None), (4, shared, "en", "web", 120)]))
    assert remove_repeats(documents(spark, [])).count() == 0


def test_sample_documents(spark, monkeypatch):
    docs = sample_documents(spark, "sf0.001")
    _compare(docs)


def test_pieces_and_batches_change_nothing(spark, monkeypatch):
    text = "".join(random.Random(5).choice("abcd") for _ in range(5000))
    data, at = np.frombuffer((text + text[100:900]).encode(), np.uint8), np.array([0, 5000, 5800])
    found = lambda: sorted((int(m), int(r), int(s) + k) for x in repeated_passages.strips(data, at)
                           for m, r, s, n in zip(*x) for k in range(n))
    whole = found()
    assert len(whole) == 4951 + 751
    monkeypatch.setattr(repeated_passages, "PIECE", 333)
    assert found() == whole


@pytest.mark.parametrize("max_bytes", [1 << 27, 1 << 16])
def test_the_filter_misses_no_key(spark, max_bytes):
    built = build_filter(spark.range(0, 100_000).selectExpr("xxhash64(id) AS key"), 100_000, max_bytes)
    keys = np.array([r[0] for r in spark.range(0, 120_000).selectExpr("xxhash64(id)").collect()]).view(np.uint64)
    found = built.contains(keys)
    assert found[:100_000].all()
    assert found[100_000:].mean() < (0.02 if max_bytes > 1 << 16 else 0.2)
    assert int(keys[5]) in built
