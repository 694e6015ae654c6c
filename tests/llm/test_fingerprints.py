import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from shopvalue.llm.fingerprints import KEPT_FRACTION, containment, fingerprint, fingerprint_text, likeness, merged

BLANKS = re.compile(r"[\x20\x09-\x0D]+")


def _expected(text, fraction=KEPT_FRACTION):
    words = [w for w in BLANKS.split((text or "").lower()) if w]
    hashes = set()
    for k in range(max(len(words) - 4, 1) if words else 0):
        seed = 42
        for word in words[k:k + 5]:
            seed = xxhash.xxh64_intdigest(word.encode(), seed=seed)
        hashes.add(seed >> 24)
    return sorted(h for h in hashes if h < fraction * 2 ** 40) or sorted(hashes)[:1]


TEXTS = [None, "", " \t\n ", "one", " One\u000b", "one two three four five", "one two three four five six", "Ünï x y z",
         " ".join(f"w{k % 90}" for k in range(3000)), "a " * 50_000]


def test_every_low_shingle_hash_is_kept(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "id long, text string")
    got = rows.select("id", fingerprint(F.col("text")), fingerprint(F.col("text"), fraction=1.0)).collect()
    assert {r[0]: r[1] for r in got} == {k: _expected(t) for k, t in enumerate(TEXTS)}
    assert {r[0]: r[2] for r in got} == {k: _expected(t, 1.0) for k, t in enumerate(TEXTS)}


def _words(rng, n):
    return " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(n))


def test_containment_of_a_passage_in_a_long_text(spark):
    rng = random.Random(2)
    passage, other, book = _words(rng, 900), _words(rng, 900), _words(rng, 30_000)
    rows = spark.createDataFrame([(passage, f"{book} {passage}", other)], "part string, whole string, other string")
    part, whole, other = (fingerprint(F.col(c)) for c in rows.columns)
    got = rows.select(containment(part, whole), containment(whole, part), containment(other, whole), likeness(part, whole),
                      likeness(whole, part), containment(part, merged(part, other)),
                      merged(part, other) == F.sort_array(F.array_union(part, other))).first()
    assert got[0] == pytest.approx(1, abs=0.02) and got[1] == pytest.approx(900 / 30_900, abs=0.02)
    assert got[2] < 0.02 and got[3] == got[4] == got[0] and got[5] == 1 and got[6]


def test_likeness_estimates_the_share_of_common_shingles(spark):
    rng = random.Random(6)
    pairs = []
    for k in range(200):
        words = _words(rng, 400).split()
        kept = 4 * k // 2
        pairs.append((" ".join(words), " ".join(words[:kept] + _words(rng, 400 - kept).split()), max(kept - 4, 0) / 396))
    rows = spark.createDataFrame(pairs, "a string, b string, share double")
    error = rows.select(F.avg(F.abs(likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))) - F.col("share")))).first()[0]
    assert error < 0.06


def test_empty_fingerprints(spark):
    rows = spark.createDataFrame([("", None, "a b")], "a string, b string, c string")
    a, b, c = (fingerprint(F.col(x)) for x in rows.columns)
    assert tuple(rows.select(likeness(a, b), likeness(a, c), containment(a, c), containment(c, a), fingerprint_text(a),
                             F.length(fingerprint_text(c))).first()) == (1, 0, 1, 0, "", 10)
