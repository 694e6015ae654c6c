"""Fingerprints of texts that tell how much of one text another contains.

A fingerprint keeps the hash of every shingle of five words that falls below a
fixed fraction of all hashes.  The same shingle is kept or dropped in every
text, so fingerprints grow with their texts, the union of two is the
fingerprint of both texts together, and the share of one that occurs in the
other estimates containment, also between a passage and a whole book.  All
steps are Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
#: Share of all shingles that a fingerprint keeps.
KEPT_FRACTION = 1 / 8

_HASH_BITS = 40
_HEX_DIGITS = _HASH_BITS // 4


def _with(value: Column, then) -> Column:
    """``then(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _scaled(hashes: Column, fraction: float) -> Column:
    """The hashes below the fraction; the smallest one if none is."""
    low = F.filter(hashes, lambda h: h < F.lit(int(fraction * (1 << _HASH_BITS))))
    least = F.filter(F.array(F.array_min(hashes)), lambda h: h.isNotNull())
    return _with(low, lambda kept: F.when(F.size(kept) > 0, F.sort_array(F.array_distinct(kept))).otherwise(least))


def fingerprint(text: Column, words: int = SHINGLE_WORDS, fraction: float = KEPT_FRACTION) -> Column:
    """The kept shingle hashes of a text, ascending, as an array of longs.

    Words stand between blanks and are compared in lower case.  A text with
    fewer words is one shingle; a text without words, or null, has an empty
    fingerprint.  Any other text keeps at least its smallest hash.
    """
    split = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")

    def hashes(w: Column) -> Column:
        starts = F.when(F.size(w) > 0, F.sequence(F.lit(0), F.greatest(F.size(w) - words, F.lit(0))))
        return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda at: F.shiftrightunsigned(
            F.xxhash64(*[F.get(w, at + k) for k in range(words)]), 64 - _HASH_BITS))

    return _with(_with(split, hashes), lambda found: _scaled(found, fraction))


def merged(a: Column, b: Column, fraction: float = KEPT_FRACTION) -> Column:
    """The fingerprint of two texts together."""
    return _with(F.array_union(a, b), lambda found: _scaled(found, fraction))


def containment(part: Column, whole: Column) -> Column:
    """Share of the first text's shingles that the second has, from 0 to 1.

    Nothing is contained in every text, and only nothing in an empty one.
    """
    shared = F.size(F.array_intersect(part, whole))
    return F.when(F.size(part) == 0, F.lit(1.0)).otherwise(shared / F.size(part))


def likeness(a: Column, b: Column) -> Column:
    """Containment of the smaller fingerprint in the larger one; an empty one is like empty ones only."""
    smaller = F.least(F.size(a), F.size(b))
    alike = F.size(F.array_intersect(a, b)) / smaller
    return F.when(smaller > 0, alike).otherwise((F.size(a) == F.size(b)).cast("double"))


def fingerprint_text(kept: Column) -> Column:
    """A fingerprint as text: ten hex digits for each hash."""
    return F.array_join(F.transform(kept, lambda h: F.lpad(F.hex(h), _HEX_DIGITS, "0")), "")
