import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from shopvalue.llm import lexical_search
from shopvalue.llm.lexical_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCUMENTS = "doc_id long, text string, score string, query string"
QUERIES = "item_id string, text string, rank int"


def _terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _expected(documents, queries, results=10):
    counted = [(i, Counter(_terms(t))) for i, t in documents]
    sizes = [sum(c.values()) for _, c in counted]
    docs, words = sum(n > 0 for n in sizes), sum(sizes)
    holding = Counter(t for _, c in counted for t in c)
    rows = []
    for item, text in queries:
        scores = []
        for (i, c), n in zip(counted, sizes):
            score = 0
            for t, repeats in Counter(_terms(text)).items():
                if c[t]:
                    weight = math.floor(1000 * math.log((2 * docs + 2) / (2 * holding[t] + 1)))
                    share = 100 - 75 + 75 * n * docs // words
                    score += repeats * weight * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * share))
            if score and i is not None:
                scores.append((-score, i))
        rows += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:results])]
    return sorted(rows, key=str)


def _compare(spark, documents, queries, results=10):
    got = search_documents(spark.createDataFrame([(*d, "x", None) for d in documents], DOCUMENTS).repartition(3),
                           spark.createDataFrame([(*q, 1) for q in queries], QUERIES), results)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == _expected(documents, queries, results)


ODD = [(1, None), (2, ""), (3, " -- "), (4, "Red fox"), (9, "red fox"), (5, "red fox"), (5, "red fox"), (None, "red fox fox"),
       (6, "über 7 red" + " fox" * 5000), (7, "blue"), (8, "blue " * 3 + "red@fox_7")]


def test_odd_documents_and_queries(spark):
    queries = [("a", "FOX red red"), ("b", None), ("c", ""), ("d", "absent"), ("e", "Über blue 7"), ("e", "fox"), (None, "blue")]
    _compare(spark, ODD, queries)
    _compare(spark, ODD, queries, results=2)
    _compare(spark, [], queries)
    _compare(spark, ODD, [])
    _compare(spark, [(1, None)], queries)


def test_random_documents_in_small_blocks_and_several_passes(spark, monkeypatch):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(60)]

    def text(longest):
        return " ".join(rng.choices(words, [1 / (k + 1) for k in range(60)], k=rng.randint(1, longest)))

    documents = [(k, text(40)) for k in range(500)] + [(k, "w1 w5 w9 w30") for k in range(600, 700)]
    queries = [(f"q{k}", text(12)) for k in range(30)] + [("copies", "w30 w9 w5")]
    _compare(spark, documents, queries)
    monkeypatch.setattr(lexical_search, "QUERY_CHARS", 300)
    _compare(spark, documents, queries, results=3)


def test_blocks_of_an_index_keep_the_best_of_all(monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_POSTINGS", 4)
    monkeypatch.setattr(lexical_search, "RANGES", 2)
    rng = random.Random(8)
    documents = [(k, " ".join(rng.choices("abcdef", k=rng.randint(1, 9)))) for k in range(200)]
    query = lexical_search.Queries([("q", "a b c c")])
    batches = [pa.RecordBatch.from_pylist([{"doc_id": i, "text": t} for i, t in documents[k:k + 20]]) for k in range(0, 200, 20)]
    holding = Counter(t for _, text in documents for t in set(text.split()))
    names = {int(lexical_search.Queries([("", t)]).terms[0]): t for t in "abc"}
    weights = [lexical_search.term_weight(200, holding[names[int(h)]]) for h in query.terms]
    corpus = lexical_search.Corpus(200, sum(len(t.split()) for _, t in documents), np.array(weights))
    top = lexical_search.Top(10)
    for parts in lexical_search._blocks(iter(batches), query):
        index, top.block_ids = lexical_search._index(corpus, parts)
        index.search(query.parts[0][0], query.parts[0][1] * corpus.weights[query.parts[0][0]], top)
    assert [(i, s) for i, s in zip(top.ids, top.scores)] == [r[2:] for r in sorted(_expected(documents, [("q", "a b c c")]), key=lambda r: r[1])]


def test_sample_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    queries = spark.read.parquet(f"{folder}/benchmark.parquet")
    got = sorted(map(tuple, search_documents(documents, queries).collect()), key=str)
    assert got == _expected([tuple(r) for r in documents.select("doc_id", "text").collect()],
                            [tuple(r) for r in queries.select("item_id", "text").collect()])
