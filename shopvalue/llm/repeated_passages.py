"""Removes passages that repeat text of an earlier document.

A passage is any string of 50 bytes.  The places where a repeated passage
could start are sorted in buckets, one at a time, by document within each
bucket; a passage repeats if the bucket has an equal one, told by a 64-bit
hash, from a smaller document.

Buckets come from a cover sample of the texts.  Of all 16-byte strings inside
a 50-byte passage, the one with the smallest hash is its mark.  Equal passages
have equal marks wherever they stand, and neighbouring passages mostly share
theirs, so one mark stands for about 18 places.  A first pass finds the marks
that occur in two documents; only places under those marks are sorted.

Documents that copy an earlier one in full lose everything and are left out of
the search: the first of them has all their passages.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopvalue.llm.bloom import BloomFilter, build_filter
from shopvalue.llm.words import mix, small_slices, text_bytes

PASSAGE_BYTES = 50
MARK_BYTES = 16
#: Suffixes that share a mark are sent on in strips of at most so many.
STRIP = 64
PIECE = 1 << 20
NO_ID = 2**63 - 1
LOW = 2**32 - 1

_LETTERS = mix(np.arange(1, 257, dtype=np.uint64))
_FACTOR = 0x9E3779B97F4A7C15

RESULT_SCHEMA = ("doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive bytes, from those of shorter strings."""
    size = max(0, len(data) - length + 1)
    power, done, out = _LETTERS[data], 0, None
    width = 1
    while width <= length:
        if length & width:
            part = power[done:done + size]
            out = part.copy() if out is None else out * np.uint64(pow(_FACTOR, width, 1 << 64)) + part
            done += width
        if width * 2 <= length:
            power = power[:-width] * np.uint64(pow(_FACTOR, width, 1 << 64)) + power[width:]
        width *= 2
    return mix(out) if size else np.empty(0, np.uint64)


def pair(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Two numbers below 2**31 and 2**32 as one, which halves what is shuffled for them."""
    return high << 32 | low


class Strips(NamedTuple):
    """Neighbouring suffixes with the same mark: row, first byte in the data, number of suffixes."""

    marks: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


def _strips_of(data: np.ndarray, at: np.ndarray) -> Strips:
    hashes = rolling_hashes(data, MARK_BYTES)
    width = PASSAGE_BYTES - MARK_BYTES + 1
    suffixes = len(data) - PASSAGE_BYTES + 1
    if suffixes <= 0:
        none = np.empty(0, np.int64)
        return Strips(np.empty(0, np.uint64), none, none, none)
    smallest, reach = hashes, 1
    while reach * 2 <= width:
        smallest = np.minimum(smallest[:-reach], smallest[reach:])
        reach *= 2
    smallest = np.minimum(smallest[:suffixes], smallest[width - reach:width - reach + suffixes])
    inside = np.ones(suffixes, dtype=bool)
    for end in at[1:-1]:  # no passage crosses the end of a text
        inside[max(0, end - PASSAGE_BYTES + 1):end] = False
    new = np.empty(suffixes, dtype=bool)
    new[0] = True
    new[1:] = (smallest[1:] != smallest[:-1]) | (inside[1:] != inside[:-1])
    starts = np.flatnonzero(new)
    counts = np.diff(starts, append=suffixes)
    keep = inside[starts]
    starts, counts = starts[keep], counts[keep]
    pieces = -(-counts // STRIP)  # long repetitive texts
    if (pieces > 1).any():
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts, counts = np.repeat(starts, pieces) + nth * STRIP, np.minimum(np.repeat(counts, pieces) - nth * STRIP, STRIP)
    return Strips(mix(smallest[starts]), np.searchsorted(at, starts, side="right") - 1, starts, counts)


def strips(data: np.ndarray, at: np.ndarray) -> Iterator[Strips]:
    """The strips of all rows, a piece of the data at a time."""
    for first in range(0, max(1, len(data) - PASSAGE_BYTES + 1), PIECE):
        last = min(len(data), first + PIECE + PASSAGE_BYTES - 1)
        low = int(np.searchsorted(at, first, side="right")) - 1
        high = int(np.searchsorted(at, last, side="left"))
        found = _strips_of(data[first:last], np.clip(at[low:high + 1] - first, 0, last - first))
        yield found._replace(rows=found.rows + low, starts=found.starts + first)


def _ordered(documents: DataFrame) -> DataFrame:
    """Rows without an id come after all others."""
    return documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")


def _row_keys(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """A checksum of each text, and a key of each row made of it and the id."""
    data, at = text_bytes(part.column(1))
    sums = np.array([zlib.crc32(data[a:b]) for a, b in zip(at[:-1], at[1:])], dtype=np.int64)
    return sums, _keys(part.column(0).to_numpy(), sums)


def _keys(ids: np.ndarray, sums: np.ndarray) -> np.ndarray:
    return mix(mix(ids.view(np.uint64)) + sums.view(np.uint64))


def _key_column(batches):
    for batch in batches:
        keys = _keys(batch.column(0).to_numpy(), batch.column(1).to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], names=["key"])


class Copies(NamedTuple):
    """Tells full copies by their row keys.

    ``copied`` has every copy; ``others`` has every other row that ``copied``
    takes for one.  So no other row counts as a copy, and the few copies that
    ``others`` takes in are searched like all documents, with the same result.
    """

    copied: BloomFilter
    others: BloomFilter

    def contains(self, keys: np.ndarray) -> np.ndarray:
        found = self.copied.contains(keys)
        found[found] = ~self.others.contains(keys[found])
        return found


def full_copies(texts: DataFrame) -> Copies:
    """Recognises the rows whose whole text an earlier document has."""
    plain = F.coalesce("text", F.lit(""))
    sums = texts.select("doc_id", F.crc32(plain.cast("binary")).alias("crc"), F.xxhash64(plain).alias("hash"),
                        F.octet_length(plain).alias("size")).checkpoint()
    same = ["crc", "hash", "size"]
    first = sums.filter(F.col("size") >= PASSAGE_BYTES).groupBy(same).agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high")
    rows = sums.join(first, same, "left").select(
        "doc_id", "crc", F.coalesce(F.col("doc_id") > F.col("low"), F.lit(False)).alias("copy")).checkpoint()
    later = rows.filter("copy").drop("copy")
    copied = build_filter(later.mapInArrow(_key_column, "key long"), later.count())
    held = texts.sparkSession.sparkContext.broadcast(copied)

    def mistaken(batches):
        for batch in _key_column(batches):
            yield batch.filter(pa.array(held.value.contains(batch.column(0).to_numpy().view(np.uint64))))

    others = rows.filter("not copy").drop("copy").mapInArrow(mistaken, "key long").checkpoint()
    return Copies(copied, build_filter(others, others.count()))


def _originals(batches, copies) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows that are no full copies, with their checksums."""
    for batch in batches:
        for part in small_slices(batch, 1):
            sums, keys = _row_keys(part)
            own = ~copies.value.contains(keys)
            yield part.filter(pa.array(own)), sums[own]


def _marks(copies):
    """Each mark once for each document and piece."""
    def scan(batches):
        for part, _ in _originals(batches, copies):
            ids = part.column(0).to_numpy()
            for found in strips(*text_bytes(part.column(1))):
                order = np.lexsort((found.marks, found.rows))
                marks, rows = found.marks[order], found.rows[order]
                new = np.ones(len(marks), dtype=bool)
                new[1:] = (marks[1:] != marks[:-1]) | (rows[1:] != rows[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(marks[new].view(np.int64)), pa.array(ids[rows[new]])],
                                                 names=["mark", "doc_id"])
    return scan


def _suffixes(copies, shared):
    """Strips under shared marks, each with the bytes of its passages."""
    def scan(batches):
        for part, sums in _originals(batches, copies):
            ids = part.column(0).to_numpy()
            data, at = text_bytes(part.column(1))
            for found in strips(data, at):
                near = shared.value.contains(found.marks)
                marks, rows, starts, counts = (x[near] for x in found)
                texts = [data[a:a + n + PASSAGE_BYTES - 1].tobytes() for a, n in zip(starts.tolist(), counts.tolist())]
                yield pa.RecordBatch.from_arrays([
                    pa.array(marks.view(np.int64)), pa.array(ids[rows]),
                    pa.array(pair(starts - at[rows], sums[rows])), pa.array(texts, pa.binary()),
                ], names=["mark", "doc_id", "start_crc", "bytes"])
    return scan


def _repeats(batches):
    """Byte ranges that an earlier document has; rows come by mark and document.

    Only the suffixes of the bucket at hand are remembered from batch to batch.
    """
    bucket = None
    seen, owners = np.empty(0, np.uint64), np.empty(0, np.int64)
    for batch in batches:
        if not len(batch):
            continue
        marks, ids, start_crc = (batch.column(k).to_numpy() for k in range(3))
        starts, sums = start_crc >> 32, start_crc & LOW
        data, offsets = text_bytes(batch.column(3))
        counts = np.diff(offsets) - PASSAGE_BYTES + 1
        rows = np.repeat(np.arange(len(batch)), counts)
        nth = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
        names = rolling_hashes(data, PASSAGE_BYTES)[offsets[rows] + nth] ^ mix(marks.view(np.uint64))[rows]
        if marks[0] != bucket:
            seen, owners = seen[:0], owners[:0]
        every, first, place = np.unique(np.concatenate([seen, names]), return_index=True, return_inverse=True)
        from_doc = np.concatenate([owners, ids[rows]])[first]
        repeated = from_doc[place[len(seen):]] < ids[rows]

        bucket = marks[-1]
        current = place[np.concatenate([np.full(len(seen), marks[0] == bucket), marks[rows] == bucket])]
        current = np.unique(current)
        seen, owners = every[current], from_doc[current]

        edge = np.diff(repeated.astype(np.int8), prepend=0, append=0) != 0
        edge[:-1] |= (nth == 0) & repeated
        cuts = np.flatnonzero(edge)
        cuts = cuts[cuts < len(rows)]
        runs = cuts[repeated[cuts]]
        ends = np.append(cuts, len(rows))[np.searchsorted(cuts, runs, side="right")]
        yield pa.RecordBatch.from_arrays([
            pa.array(ids[rows[runs]]), pa.array(sums[rows[runs]]),
            pa.array(pair(starts[rows[runs]] + nth[runs], starts[rows[runs]] + nth[runs] + (ends - runs) + PASSAGE_BYTES - 1)),
        ], names=["doc_id", "crc", "span"])


def _without(text: bytes, spans: list[int]) -> tuple[bytes, int]:
    """The text without the spans, and the number of separate runs removed."""
    kept, done, runs = [], -1, 0
    for start, end in ((s >> 32, s & LOW) for s in sorted(spans)):
        if start > done:
            kept.append(text[max(done, 0):start])
            runs += 1
        done = max(done, end)
    return b"".join(kept) + text[max(done, 0):], runs


def _result(ids: list[int], texts: list[str | None], spans: list[list[int]]) -> pa.RecordBatch:
    rows = []
    for doc_id, text, own in zip(ids, texts, spans):
        data = (text or "").encode()
        kept, runs = _without(data, own)
        rows.append((None if doc_id == NO_ID else doc_id, len(data), len(data) - len(kept), runs,
                     hashlib.sha256(kept).hexdigest(), kept))
    columns = zip(*rows) if rows else [[]] * 6
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.string(), pa.binary()])],
        names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def _settled(copies, changed):
    """Results of rows that need no search result: full copies, and rows without repeats."""
    def cut(batches):
        for batch in batches:
            for part in small_slices(batch, 1):
                _, keys = _row_keys(part)
                copied = copies.value.contains(keys)
                done = copied | ~changed.value.contains(keys)
                part = part.filter(pa.array(done))
                texts = part.column(1).to_pylist()
                whole = [[len(t.encode())] if c else [] for t, c in zip(texts, copied[done])]
                yield _result(part.column(0).to_pylist(), texts, whole)
    return cut


def _unsettled(copies, changed):
    def keep(batches):
        for batch in batches:
            for part in small_slices(batch, 1):
                _, keys = _row_keys(part)
                yield part.filter(pa.array(~copies.value.contains(keys) & changed.value.contains(keys)))
    return keep


def _cut(batches):
    for batch in batches:
        for part in small_slices(batch, 1):
            ids, texts, spans = (part.column(k).to_pylist() for k in range(3))
            yield _result(ids, texts, [own or [] for own in spans])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Every document without the passages that a smaller ``doc_id`` also has.

    Each byte covered by a 50-byte string that also starts in a document with
    a smaller id goes; overlapping strings count, and all are judged on the
    texts as they come.  ``kept`` holds the remaining UTF-8 bytes, which can
    end inside a character.  One row comes back for each input row.  Null
    texts are empty; rows with equal ids are not earlier than each other; rows
    without an id are later than all others and equal among themselves.
    """
    share = documents.sparkSession.sparkContext.broadcast
    texts = _ordered(documents)
    copies = share(full_copies(texts))
    shared = (
        texts.mapInArrow(_marks(copies), "mark long, doc_id long")
        .groupBy("mark").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
        .filter("low < high").select("mark").checkpoint()
    )
    marks = share(build_filter(shared, shared.count()))
    spans = (
        texts.mapInArrow(_suffixes(copies, marks), "mark long, doc_id long, start_crc long, bytes binary")
        .repartition("mark").sortWithinPartitions("mark", "doc_id")
        .mapInArrow(_repeats, "doc_id long, crc long, span long")
        .groupBy("doc_id", "crc").agg(F.collect_set("span").alias("spans")).checkpoint()
    )
    changed = share(build_filter(spans.select("doc_id", "crc").mapInArrow(_key_column, "key long"), spans.count()))
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    joined = texts.mapInArrow(_unsettled(copies, changed), texts.schema).withColumn("crc", crc).join(
        spans, ["doc_id", "crc"], "left").select("doc_id", "text", "spans")
    return texts.mapInArrow(_settled(copies, changed), RESULT_SCHEMA).unionByName(joined.mapInArrow(_cut, RESULT_SCHEMA))
