import os
from collections import Counter

import numpy as np

from shopvalue.llm.components import connected_components
from shopvalue.llm.vector_duplicates import near_pairs, vector_duplicates

SCHEMA = "vec_id long, embedding array<float>, label int"


def _roots(nodes, links):
    root = {n: n for n in nodes}
    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_paths_stars_and_loops(spark):
    r = np.random.default_rng(1)
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (300, 300)]
    edges += [(int(a), int(b)) for a, b in r.integers(400, 700, (200, 2))]
    got = {r[0]: r[1] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    nodes = {n for e in edges for n in e if e[0] != e[1]}
    assert got == _roots(nodes, [e for e in edges if e[0] != e[1]])
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def _compare(frame, rows, **how):
    sound = lambda v: v is not None and len(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)
    links = []
    for i, (a, v, x) in enumerate(rows):
        for b, w, y in rows[:i]:
            if None not in (a, b, x, y) and x == y and sound(v) and sound(w) and len(v) == len(w):
                v1, w1 = np.float32(v).astype(float), np.float32(w).astype(float)
                if v1 @ w1 / (np.linalg.norm(v1) * np.linalg.norm(w1)) >= 0.98:
                    links.append((a, b))
    roots, count = _roots({r[0] for r in rows if r[0] is not None}, links), Counter(n for e in links for n in e)
    want = [(i, count[i], roots.get(i), i is not None and roots[i] == i) for i, _, _ in rows]
    got = [tuple(r) for r in vector_duplicates(frame, **how).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.0], 1), (4, [1.0, 0.0], 2), (5, [1.0, 0.0], None), (6, None, 1),
            (7, [0.0, 0.0], 1), (8, [nan, 1.0], 1), (9, [inf, 0.0], 1), (10, [None, 1.0], 1), (11, [1.0, 0.2], 1), (12, [1.0, 0.39], 1),
            (13, [], 1), (14, [1.0], 1), (15, [-1.0, 0.0], 1), (16, [1.0, 0.0, 0.0], 1), (None, [1.0, 0.0], 1), (17, [1e-20, 0.0], 1)]
    _compare(spark.createDataFrame(rows, SCHEMA), rows)
    assert vector_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_many_tiles_lose_no_link(spark):
    frame = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "embeddings.parquet"))
    rows = [(r["vec_id"], r["embedding"], r["label"]) for r in frame.collect()]
    _compare(frame, rows)
    _compare(frame, rows, block=16)


def test_few_pairs_are_computed_in_full():
    r = np.random.default_rng(2)
    v = r.normal(size=(600, 64))
    v[300:] = v[:300] + r.normal(size=(300, 64)) * 0.2
    a, b, full = near_pairs(v, np.zeros(600), 0.98)
    unit = v / np.linalg.norm(v, axis=1)[:, None]
    i, j = np.nonzero(np.triu(unit @ unit.T >= 0.98, 1))
    assert sorted(zip(a, b)) == sorted(zip(i, j))
    assert full < 600
