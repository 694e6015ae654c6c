import random
import re
from collections import Counter

import numpy as np
import pytest

from shopvalue.llm import shingle_join
from shopvalue.llm.components import tiles
from shopvalue.llm.shingle_join import first_of_groups, occurrence_search, shingle_groups
from tests.llm.texts import documents, sample_documents


def _shingles(text, n):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


def _expected(rows, n, percent):
    sets = [_shingles(t, n) for _, t in rows]
    root, count = {i: i for i, _ in rows}, Counter()
    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for k, a in enumerate(sets):
        for m in range(k):
            b = sets[m]
            if a and b and None not in (rows[k][0], rows[m][0]) and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((find(rows[k][0]), find(rows[m][0])))
                root[high] = low
                count[k] += 1
                count[m] += 1
    return sorted(((i, len(s), find(i), count[k]) for k, ((i, _), s) in enumerate(zip(rows, sets))), key=repr)


def _compare(docs, words=4, percent=85, **how):
    got = [tuple(r) for r in shingle_groups(docs, words, percent, **how).collect()]
    assert sorted(got, key=repr) == _expected([tuple(r) for r in docs.select("doc_id", "text").collect()], words, percent)


def _edited(r, words, edits):
    words = list(words)
    for _ in range(edits):
        words[r.randrange(len(words))] = f"w{r.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("words, percent, block", [(4, 85, 512), (5, 80, 512), (4, 85, 7)])
def test_families_of_edited_texts(spark, words, percent, block):
    r = random.Random(4)
    texts = [None, "", "  ", "one", "ONE", "one two", "two one", "one two three four", "a a a a a a", "a a a a"]
    line = " ".join(f"common{k}" for k in range(12))
    for _ in range(6):
        base = [f"b{r.randrange(10**6)}" for _ in range(r.randint(20, 160))]
        texts += [_edited(r, base, r.randint(0, 6)) for _ in range(25)] + [" ".join(base)] * 3 + [line + " " + " ".join(base[:20])]
    docs = documents(spark, texts, extra=[(None, "one two", None, None, None)])
    _compare(docs, words, percent, block=block)


def test_sample_documents(spark):
    _compare(sample_documents(spark, "sf0.01"))
    assert shingle_groups(documents(spark, [])).count() == 0


def test_search_finds_every_pair():
    r = np.random.default_rng(5)
    base = np.unique(r.integers(0, 10**6, 60).astype(np.uint64))
    sets = [np.unique(np.concatenate([r.permutation(base)[:r.integers(40, 60)], r.integers(10**7, 10**8, r.integers(0, 9)).astype(np.uint64)]))
            for _ in range(80)]
    linked = lambda i, j: 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))
    a, b = occurrence_search(sets, np.zeros(80, int), 80)
    assert sorted(zip(a, b)) == [(i, j) for i in range(80) for j in range(i + 1, 80) if linked(i, j)]
    side = np.arange(80) % 2
    a, b = occurrence_search(sets, side, 80)
    assert sorted(zip(a, b)) == [(i, j) for i in range(0, 80, 2) for j in range(1, 80, 2) if linked(i, j)]


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{k}" for k in range(50))
    docs = documents(spark, [None, text, text + " more", "other text", "Other  text", ""], extra=[(None, text, None, None, None)])
    kept = first_of_groups(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=repr) == sorted((r for r in docs.collect() if r["doc_id"] not in (2, 4)), key=repr)


def test_ids_that_stand_for_several_texts(spark):
    r = random.Random(12)
    base = [f"b{k}" for k in range(60)]
    other = [f"c{k}" for k in range(60)]
    near = " ".join(base + ["more"])
    rows = [(5, " ".join(base)), (5, " ".join(other)), (7, near), (9, " ".join(other[1:])), (3, "unlike " * 3 + "all"), (5, None),
            (11, None), (11, near), (11, near), (None, near), (2, ""), (2, " ".join(f"d{k}" for k in range(40)))]
    rows += [(r.randrange(20, 40), _edited(r, base if k % 2 else other, r.randint(0, 9))) for k in range(60)]
    docs = documents(spark, [], extra=[(i, t, None, None, None) for i, t in rows])
    _compare(docs)
    _compare(docs, 5, 80)
    kept = {x.doc_id for x in first_of_groups(documents(spark, [], extra=[(i, t, None, None, None) for i, t in rows[:5]])).collect()}
    assert kept == {3, 5}


def test_a_family_travels_once(spark, monkeypatch):
    r = random.Random(7)
    base = [f"b{k}" for k in range(160)]
    docs = documents(spark, [_edited(r, base, 1) for _ in range(700)])
    dealt = []

    def counted(*how):
        rows = tiles(*how).checkpoint()
        dealt.append(rows.count())
        return rows

    monkeypatch.setattr(shingle_join, "tiles", counted)
    found = shingle_groups(docs, 4, 85)
    assert dealt == [700]
    assert found.filter("component_id = 0 AND n_links = 699").count() == 700


def test_long_texts_count_as_several(spark):
    rows = spark.range(40).selectExpr("id", "0L AS kind", "IF(id < 10, 7D, 1D) AS size")
    tile_count = lambda *weight: tiles(rows, ["kind"], "id", 50, *weight).select("tile").distinct().count()
    assert tile_count() == 1
    assert tile_count(rows["size"]) == 3


def test_copies_alone_are_not_searched(spark, monkeypatch):
    r = random.Random(8)
    texts = [" ".join(f"w{r.randrange(10**6)}" for _ in range(80)) for _ in range(30)]
    searched = []
    sets_of = shingle_join._sets_of
    monkeypatch.setattr(shingle_join, "_sets_of", lambda wanted, words: searched.append(wanted.value) or sets_of(wanted, words))
    docs = documents(spark, texts + texts)
    found = {tuple(x) for x in shingle_groups(docs, 4, 85).select("doc_id", "component_id", "n_links").collect()}
    assert found == {(k, k % 30, 1) for k in range(60)}
    assert not searched[0].contains(shingle_join._keys(np.arange(60))).any()
