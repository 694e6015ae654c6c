import hashlib
import random

import pytest

from shopvalue.llm.manifest import verify_documents

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, found_text string, place string, node long"


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row, text):
    fields = (row[0], row[3], row[2], row[4], text)
    return _hash("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def _fold(nodes, members, beside):
    """Hashes runs of eight up to one node and notes the nodes beside each member's path."""
    while len(nodes) > 1:
        above, grouped = [], []
        for k in range(0, len(nodes), 8):
            run = nodes[k:k + 8]
            for j, group in enumerate(members[k:k + 8]):
                for m in group:
                    beside[m].append(("".join(run[:j]), "".join(run[j + 1:])))
            above.append(_hash("".join(run)))
            grouped.append([m for group in members[k:k + 8] for m in group])
        nodes, members = above, grouped
    return nodes[0]


def _expected(rows):
    languages = {}
    for n, row in enumerate(rows):
        languages.setdefault(row[2], []).append(n)
    beside = [[] for _ in rows]
    subroots = []
    ordered = sorted(languages, key=lambda x: (x is not None, (x or "").encode()))
    for language in ordered:
        own = sorted(languages[language], key=lambda n: (rows[n][0] is not None, rows[n][0] or 0, _leaf(rows[n], rows[n][1]),
                                                        _leaf(rows[n], rows[n][5])))
        subroots.append(_fold([_leaf(rows[n], rows[n][1]) for n in own], [[n] for n in own], beside))
    root = _fold(subroots, [languages[x] for x in ordered], beside) if rows else None
    out = []
    for n, row in enumerate(rows):
        folded = _leaf(row, row[5])
        for left, right in beside[n]:
            folded = _hash(left + folded + right)
        out.append((row[0], _leaf(row, row[1]), subroots[ordered.index(row[2])], root,
                    _hash("".join(a + b for a, b in beside[n])), folded, folded == root))
    return sorted(out, key=str)


def _compare(spark, rows, block_levels=4):
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], DOCUMENTS).repartition(3)
    got = verify_documents(table, block_levels=block_levels)
    assert sorted(map(tuple, got.collect()), key=str) == _expected(rows)


def _rows(n, languages, rng):
    rows = []
    for k in range(n):
        text = rng.choice([None, "", "Ü", f"Text {k}", "same"])
        found = text.lower() if text and rng.random() < 0.3 else text
        rows.append((k * 7 % 1009 - 300, text, rng.choice(languages), rng.choice([None, "web"]), rng.choice([None, 3]), found))
    return rows


@pytest.mark.parametrize("block_levels", [1, 4])
def test_versions_against_a_tree_in_memory(spark, block_levels):
    rng = random.Random(3)
    _compare(spark, _rows(600, [None, "", "de", "en", "en", "en"], rng), block_levels)
    _compare(spark, _rows(65, ["en"], rng), block_levels)


def test_odd_tables(spark):
    rng = random.Random(4)
    _compare(spark, [])
    _compare(spark, [(1, "One", "en", None, 3, "One")])
    _compare(spark, _rows(40, [f"l{k}" for k in range(20)], rng))
    repeated = [(1, "A", "en", "web", 1, "a"), (1, "A", "en", "web", 1, "A"), (None, None, "en", None, None, None),
                (2, "x" * 300_000, "en", "web", 1, "x" * 300_000)]
    _compare(spark, repeated)


def test_a_null_text_is_not_an_empty_one(spark):
    rows = [(1, None, "en", "web", 0, ""), (2, "b", "en", "web", 1, "b")]
    got = verify_documents(spark.createDataFrame([(*r, "x", 1) for r in rows], DOCUMENTS))
    assert {r.doc_id: r.verified for r in got.collect()} == {1: False, 2: True}
