import heapq
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shopvalue.llm import mixing
from shopvalue.llm.mixing import apportion, mix_sources, mixed_documents
from tests.llm.texts import SCHEMA, documents, sample_documents


def _targets(sizes):
    """Weights 5, 2, 1 by name, null last; no target above three times its source."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(3 * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        target = {s: 3.0 * sizes[s] if s in full else left * weight[s] / open_weight for s in names}
        over = {s for s in names if s not in full and target[s] > 3 * sizes[s] * (1 + 1e-12)}
        if not over:
            return target
        full |= over


def _check(docs, near):
    rows = mix_sources(docs).collect()
    texts = docs.select("doc_id", "text", "source").collect()
    size = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    assert Counter((r["doc_id"], r["size"], r["source"]) for r in rows) == Counter((i, size(t), s) for i, t, s in texts)
    sizes, taken = Counter(), Counter()
    for i, t, s in texts:
        sizes[s] += size(t)
    target = _targets(sizes)
    for r in rows:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(target[r["source"]])
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
    for s in sizes:
        assert abs(taken[s] - target[s]) <= near + 0.02 * target[s], s
    key = lambda r: repr(tuple(r))
    assert sorted(rows, key=key) == sorted(mix_sources(docs.repartition(5)).collect(), key=key)


def test_sample_documents_meet_their_targets(spark):
    _check(sample_documents(spark), 64)


def test_many_shards_meet_their_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_DOCUMENTS", 40)
    _check(sample_documents(spark), 64)


def test_odd_rows(spark):
    rows = [(k, "w " * (k % 7 * 40), "en", s, 0) for k, s in enumerate(["a", "b", None, "", "B", "é", "a"] * 20)]
    rows += [(1, None, None, None, None), (None, "one two", None, "a", None), (None, "one two", None, "a", None), (5, "", "x", "empty", 0)]
    _check(spark.createDataFrame(rows, SCHEMA), 64)
    assert mix_sources(documents(spark, [])).count() == 0
    assert [r["taken"] for r in mix_sources(documents(spark, [None, ""])).collect()] == [0, 0]


@pytest.mark.parametrize("seats", [0, 1, 7, 100, 1001])
def test_quotas_are_those_of_dealing_one_seat_at_a_time(spark, seats):
    votes = [(g, k, float(v)) for g in range(2) for k, v in enumerate([53000, 24000, 23000, 11, 0, 7000 * (g + 1), 900, 901])]
    parties = spark.createDataFrame(votes, "grp int, party int, votes double")
    got = defaultdict(dict)
    for r in apportion(parties, "votes", F.lit(seats), ["grp"], ["party"]).collect():
        got[r["grp"]][r["party"]] = r["quota"]
    for g in range(2):
        queue = [(-v, k, v, 0) for h, k, v in votes if h == g]
        heapq.heapify(queue)
        want = Counter({k: 0 for _, k, _, _ in queue})
        for _ in range(seats):
            _, k, v, n = heapq.heappop(queue)
            want[k] += 1
            heapq.heappush(queue, (-v / (2 * n + 3), k, v, n + 1))
        assert got[g] == dict(want)


def test_mixed_documents_keep_their_columns(spark):
    docs = documents(spark, ["one two three"] * 50, extra=[(None, "no id here", None, "b", None), (3, "one two three", "en", "web", 13), (99, None, None, None, None)])
    mixed = mixed_documents(docs)
    assert mixed.columns == [*docs.columns, "taken"]
    rows = mixed.collect()
    assert len({r["doc_id"] for r in rows}) >= 2 * mixing.BLOCK_WORDS // 3 and all(0 < r["taken"] <= 9 and r["text"] for r in rows)
