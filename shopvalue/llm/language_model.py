"""Scores texts with a two-word language model kept in Bloom filters.

The filters hold every word pair of the training texts with its count on a
logarithmic scale: a pair of level 3 is put in as (pair, 1), (pair, 2) and
(pair, 3), and asking for one level after the other gives the level back.
Pairs are dealt by hash to shelves, and each shelf is a filter as large as its
pairs need.  Tasks hold as many shelves as fit in ``PASS_BYTES``; when the
corpus has more, the texts are read again for the next ones, so no pair is
ever left out.

A word's probability after another is (pairs + S * p) / (first word + S): how
often the pair and its first word occur, smoothed by S = ``SMOOTHING`` words
drawn with their plain frequency p.  A join supplies the exact counts of all
but the most frequent words, which every task holds.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopvalue.llm.words import SPACED, mix, small_slices, split_words, text_bytes

#: Filter bytes that a task holds at once.  More memory means fewer passes over the texts.
PASS_BYTES = 128 << 20
BITS_PER_KEY, PROBES = 12, 4
#: A shelf has the pairs of about so many training words.
SHELF_WORDS = 1 << 17
#: Bits of a pair's hash.  Among a billion pairs, four in a million share theirs
#: with another, far fewer than the filters mistake.
PAIR_BITS = 48
SMOOTHING = 100.0
#: Every task holds the exact counts of the most frequent words, at most so many.
FREQUENT_WORDS = 1 << 19
HELD_KEYS = 1 << 21

#: Ends a text, and stands before its first word.
END = np.uint64(0x454E44)
_PAIR, _LEVEL, _LOW = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0xFFFFFFFF)
#: The least count of each level, two levels for every doubling.
LEVEL_COUNTS = np.unique(np.floor(2.0 ** (np.arange(120) / 2)).astype(np.int64))


class Tokens(NamedTuple):
    """Words of a column with an end after each text, their pairs with the word before, and the row of each."""

    words: np.ndarray
    pairs: np.ndarray
    rows: np.ndarray


def pair_hashes(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(before * _PAIR + words) >> np.uint64(64 - PAIR_BITS)


def token_sequence(column: pa.Array) -> Tokens:
    found = split_words(*text_bytes(column), SPACED)
    words = np.insert(found.hashes, found.at[1:], END)
    # The word before the first of a text is the end of the text before it.
    return Tokens(words, pair_hashes(np.roll(words, 1), words), np.repeat(np.arange(len(column)), np.diff(found.at) + 1))


def training(doc_id: Column) -> Column:
    """The four fifths of the documents that the model learns from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 != 1


def _merged(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with their summed counts."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0)
    return keys[starts], np.add.reduceat(n[order], starts) if len(starts) else n


def _counts(field: str):
    """Counts of the ``words`` or ``pairs`` of a task's texts, a bounded number of keys at a time."""
    def batch_of(keys, n):
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])

    def scan(batches):
        parts, held = [], 0
        for batch in batches:
            for part in small_slices(batch, 0):
                keys = getattr(token_sequence(part.column(0)), field)
                parts.append((keys, np.ones(len(keys), np.int64)))
                held += len(keys)
                if held > HELD_KEYS:
                    parts = [_merged(*map(np.concatenate, zip(*parts)))]
                    held = len(parts[0][0])
                    if held > HELD_KEYS // 2:
                        yield batch_of(*parts[0])
                        parts, held = [], 0
        if parts:
            yield batch_of(*_merged(*map(np.concatenate, zip(*parts))))
    return scan


def _bits(pairs: np.ndarray, levels: np.ndarray | int, sizes: np.ndarray | int):
    """The probed bits of each pair and level in a filter of ``sizes`` bits, one array per probe."""
    spread = mix(pairs + np.asarray(levels).astype(np.uint64) * _LEVEL)
    at, step = spread & _LOW, spread >> np.uint64(32) | np.uint64(1)
    for _ in range(PROBES):
        yield (at * np.asarray(sizes).astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        at = at + step & _LOW


def _shelf_filter(pairs: np.ndarray, n: np.ndarray) -> bytes:
    levels = np.searchsorted(LEVEL_COUNTS, n, side="right")
    size = -(-int(levels.sum()) * BITS_PER_KEY // 8) * 8
    nth = np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels) + 1
    filled = np.zeros(size, dtype=bool)
    for bit in _bits(np.repeat(pairs, levels), nth, size):
        filled[bit] = True
    return np.packbits(filled, bitorder="little").tobytes()


def _fill_shelves(shift: int):
    """One filter for each shelf; the rows come in the order of their pairs."""
    def fill(batches):
        def finished(pairs, n):
            return pa.RecordBatch.from_arrays([pa.array([int(pairs[0]) >> shift]), pa.array(
                [_shelf_filter(*_merged(pairs, n))], pa.binary())], names=["shelf", "filter"])

        kept: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            pairs, n = (c.to_numpy() for c in batch.columns)
            pairs = pairs.view(np.uint64)
            edges = np.flatnonzero(np.diff(pairs >> np.uint64(shift))) + 1
            for k, part in enumerate(zip(np.split(pairs, edges), np.split(n, edges))):
                if kept and len(part[0]) and (k or kept[0][0][0] >> np.uint64(shift) != part[0][0] >> np.uint64(shift)):
                    yield finished(*map(np.concatenate, zip(*kept)))
                    kept = []
                if len(part[0]):
                    kept.append(part)
        if kept:
            yield finished(*map(np.concatenate, zip(*kept)))
    return fill


class PairCounts(NamedTuple):
    """The filters of consecutive shelves; shelf ``first`` + k has the bytes at[k]:at[k + 1]."""

    first: int
    shift: int
    at: np.ndarray
    filters: np.ndarray

    def covers(self, pairs: np.ndarray) -> np.ndarray:
        shelves = (pairs >> np.uint64(self.shift)).astype(np.int64) - self.first
        return (shelves >= 0) & (shelves < len(self.at) - 1)

    def counts(self, pairs: np.ndarray) -> np.ndarray:
        """How often each covered pair was seen, rounded down to a level, found by asking for 1, 2, ..."""
        shelves = (pairs >> np.uint64(self.shift)).astype(np.int64) - self.first
        start, size = self.at[shelves], np.diff(self.at)[shelves] * 8
        found = np.zeros(len(pairs), dtype=np.int64)
        alive, level = np.flatnonzero(size), 1
        while len(alive):
            known = np.ones(len(alive), dtype=bool)
            for bit in _bits(pairs[alive], level, size[alive]):
                known &= self.filters[start[alive] + (bit >> 3)] >> (bit & 7).astype(np.uint8) & np.uint8(1) > 0
            alive = alive[known]
            found[alive] = level
            level += 1
        return np.concatenate([[0], LEVEL_COUNTS])[np.minimum(found, len(LEVEL_COUNTS))]


class LanguageModel(NamedTuple):
    """Filters by shelf, shelves and bits below a shelf's number, passes that they need, counts of
    frequent words (sorted by word), all word counts, tokens and distinct tokens."""

    shelves: DataFrame
    number: int
    shift: int
    passes: int
    frequent: tuple[np.ndarray, np.ndarray]
    counts: DataFrame
    tokens: int
    distinct: int

    def pairs(self, nth: int) -> PairCounts:
        """The filters that tasks hold in pass ``nth``, counted from 0."""
        first, last = (self.number * k // self.passes for k in (nth, nth + 1))
        held = {s: f for s, f in self.shelves.filter(F.col("shelf").between(first, last - 1)).toLocalIterator()}
        parts = [held.pop(s, b"") for s in range(first, last)]
        return PairCounts(first, self.shift, np.cumsum([0, *map(len, parts)]), np.frombuffer(b"".join(parts), np.uint8))


def _most_frequent(counts: DataFrame) -> DataFrame:
    """All words from some count on, the lowest that leaves at most ``FREQUENT_WORDS``."""
    step = F.floor(F.log2("n") * 16)
    room, least = FREQUENT_WORDS, 0
    for r in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):
        room -= r["count"]
        if room < 0:
            least = r["step"] + 1
            break
    return counts.filter(step >= least)


def fit_language_model(texts: DataFrame, pass_bytes: int = PASS_BYTES) -> LanguageModel:
    """Learns from the column ``text``; null texts count as empty.

    Filters beyond ``pass_bytes`` are held in several passes over the scored texts.
    """
    texts = texts.select("text")
    counts = texts.mapInArrow(_counts("words"), "key long, n long").groupBy(F.col("key").alias("word")).agg(
        F.sum("n").alias("n")).checkpoint()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = _most_frequent(counts).toPandas()
    words = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)

    bits = min(PAIR_BITS, (total // SHELF_WORDS).bit_length())
    shift = PAIR_BITS - bits
    shelves = (texts.mapInArrow(_counts("pairs"), "key long, n long").repartition(F.shiftright("key", shift))
               .sortWithinPartitions("key").mapInArrow(_fill_shelves(shift), "shelf long, filter binary").checkpoint())
    size = shelves.agg(F.coalesce(F.sum(F.length("filter")), F.lit(0))).first()[0]
    return LanguageModel(shelves, 1 << bits, shift, min(1 << bits, max(1, -(-size // pass_bytes))),
                         (words[order], top["n"].to_numpy(np.int64)[order]), counts, total, distinct)


_PARTS = "doc_id long, crc long, word long, rows long, n long, fallen long, n_tokens long, n_known long, base double, score double"
_NAMES = [c.split()[0] for c in _PARTS.split(", ")]


def _measure(held, frequent, total: int, distinct: int, smoothing: float, first: bool):
    """One row of sums for each text, and one for each of its less frequent words.

    Every pass adds the pairs that its filters cover; the first one also adds
    what depends on single words.
    """
    all_words = np.log10(total + 0.5 * (distinct + 1))

    def scan(batches):
        known, counts = frequent.value
        for batch in batches:
            for part in small_slices(batch, 1):
                tokens, size = token_sequence(part.column(1)), len(part)
                place = np.minimum(np.searchsorted(known, tokens.words), max(0, len(known) - 1))
                common = known[place] == tokens.words if len(known) else np.zeros(len(place), bool)
                n = np.where(common, counts[place], 0) if len(known) else np.zeros(len(place), np.int64)
                plain = np.where(common, np.log10(n + 0.5) - all_words, 0.0)
                covered = np.flatnonzero(held.value.covers(tokens.pairs))
                # Asked in order, neighbours lie in one shelf, and frequent pairs with many levels come once.
                distinct_pairs, of = np.unique(tokens.pairs[covered], return_inverse=True)
                seen = held.value.counts(distinct_pairs)[of]
                smooth = np.where(common, smoothing * 10**plain, 0.0)[covered]
                score, fallen = np.zeros(len(plain)), np.zeros(len(plain), bool)
                fallen[covered] = seen == 0
                score[covered] = np.where(seen > 0, np.log10(np.maximum(seen, 1) + smooth), np.log10(smoothing) + plain[covered])
                if first:
                    score -= np.where(common, np.log10(n + smoothing), 0.0)
                sums = lambda x: np.bincount(tokens.rows, x, size)
                data, at = text_bytes(part.column(1))
                crc = np.array([zlib.crc32(data[a:b]) for a, b in zip(at[:-1], at[1:])], dtype=np.int64)
                own = ~common & (fallen | first)
                rows, words = tokens.rows[own], tokens.words[own]
                order = np.lexsort((words, rows))
                rows, words, fell = rows[order], words[order], fallen[own][order].astype(np.int64)
                new = np.flatnonzero((np.diff(rows, prepend=-1) != 0) | (np.diff(words, prepend=~words[:1]) != 0))
                ids, none, once = part.column(0), np.zeros(len(new), np.int64), np.full(size, int(first))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, (
                    crc, mix(crc.view(np.uint64)).view(np.int64), once, once * 0, once * 0, sums(once[tokens.rows]).astype(np.int64),
                    sums(common & first).astype(np.int64), sums(plain * first), sums(score)))], names=_NAMES)
                if len(new):
                    yield pa.RecordBatch.from_arrays([ids.take(pa.array(rows[new])), *map(pa.array, (
                        crc[rows[new]], words[new].view(np.int64), none, np.diff(new, append=len(rows)) * first,
                        np.add.reduceat(fell, new), none, none, none * 0.0, none * 0.0))], names=_NAMES)
    return scan


def _measured(documents: DataFrame, model: LanguageModel, smoothing: float) -> DataFrame:
    share = documents.sparkSession.sparkContext.broadcast
    texts, frequent, parts = documents.select(F.col("doc_id").cast("long"), "text"), share(model.frequent), None
    for nth in range(model.passes):
        held = share(model.pairs(nth))
        part = texts.mapInArrow(_measure(held, frequent, model.tokens, model.distinct, smoothing, nth == 0), _PARTS)
        if model.passes > 1:
            part = part.checkpoint()
            held.destroy()
        parts = part if parts is None else parts.unionByName(part)
    return parts


def score_texts(documents: DataFrame, model: LanguageModel, smoothing: float = SMOOTHING) -> DataFrame:
    """log10 probability of every text under the model and under word frequencies alone.

    ``n_known`` counts the tokens that the training texts have.  One row comes
    back for each input row; null and empty texts consist of the end alone.
    """
    count = F.coalesce("count", F.lit(0))
    plain = F.log10(count + 0.5) - float(np.log10(model.tokens + 0.5 * (model.distinct + 1)))
    measured = _measured(documents, model, smoothing).join(model.counts.withColumnRenamed("n", "count"), "word", "left")
    summed = measured.groupBy("doc_id", "crc").agg(
        F.sum("rows").alias("rows"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(count > 0, F.col("n")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + F.col("n") * plain).alias("base"),
        F.sum(F.col("score") + F.col("fallen") * plain - F.col("n") * F.log10(count + smoothing)).alias("score"))
    each = lambda c: (F.col(c) / F.col("rows"))
    return summed.select(
        "doc_id", each("n_tokens").cast("long").alias("n_tokens"), each("n_known").cast("long").alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"), each("base").alias("base_score"), each("score").alias("score"),
        F.explode(F.sequence(F.lit(1).cast("long"), "rows")).alias("nth")).drop("nth")
