"""Finds and removes training text that repeats benchmark items.

The windows of all benchmark items form a hash set that every task holds: one
sorted array of hashes beside the items' text.  Each task slides the same
windows over its documents, looks them up in the set and confirms a hit by
comparing the words themselves.  A benchmark too large for one set is split
into several, one pass over the documents for each, whose hits are united.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopvalue.llm.words import (ALPHANUMERIC, LOWER, run_hashes, small_slices, split_words,
                                 text_bytes)

WINDOW_WORDS = 13
#: A document is contaminated from this share of hit words on: one in twenty.
CONTAMINATED_ONE_IN = 20
#: Characters of benchmark text whose windows are held at a time; a set takes about five bytes for each.
SET_CHARS = 16 << 20

_SPACES = bytes(b if ALPHANUMERIC[b] else 32 for b in LOWER)
_BITS = 20
#: Windows whose items a task remembers.
MAX_KNOWN = 100_000

OVERLAP_SCHEMA = ("doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, "
                  "contaminated boolean, item_ids array<string>, "
                  "hit_spans array<struct<start: long, end: long>>")


def normalised(text: bytes) -> list[bytes]:
    """The words of a text as they are compared."""
    return text.translate(_SPACES).split()


class BenchmarkWindows:
    """Hash set of benchmark windows that leads back to the items and words behind each hash."""

    def __init__(self, items: list[tuple[object, str | None]], window: int = WINDOW_WORDS):
        self.ids = [None if i is None else str(i) for i, _ in items]
        data, at = text_bytes(pa.array([t for _, t in items], pa.string()))
        words = split_words(data, at, ALPHANUMERIC)
        self.data, self.at = data, words.at
        self.starts, self.ends = words.starts.astype(np.uint32), words.ends.astype(np.uint32)
        lengths = np.minimum(np.diff(words.at), window)
        #: By length of the windows: their hashes in order, the first word of each, and a quick test of a hash's first bits.
        self.windows = {}
        for n in np.unique(lengths[lengths > 0]).tolist():
            runs = run_hashes(words.hashes, n)
            inside = np.zeros(len(runs) + 1, dtype=np.int64)
            rows = np.flatnonzero(lengths == n)
            np.add.at(inside, words.at[rows], 1)
            np.add.at(inside, words.at[rows + 1] - n + 1, -1)
            first = np.flatnonzero(np.cumsum(inside[:-1]) > 0)
            first = first[np.argsort(runs[first], kind="stable")].astype(np.uint32)
            marks = np.zeros(1 << _BITS, dtype=bool)
            marks[(runs[first] >> np.uint64(64 - _BITS)).astype(np.int64)] = True
            self.windows[n] = runs[first], first, marks
        self.known: dict[tuple[int, int], dict[tuple[bytes, ...], set[str]]] = {}

    def _owners(self, n: int, key: int) -> dict[tuple[bytes, ...], set[str]]:
        """The items of each window with a hash, by the window's words."""
        found = self.known.get((n, key))
        if found is None:
            if len(self.known) >= MAX_KNOWN:
                self.known.clear()
            keys, first, _ = self.windows[n]
            found = self.known[n, key] = {}
            a, b = np.searchsorted(keys, np.uint64(key), side="left"), np.searchsorted(keys, np.uint64(key), side="right")
            for word in first[a:b].tolist():
                text = self.data[self.starts[word]:self.ends[word + n - 1]].tobytes()
                owner = self.ids[int(np.searchsorted(self.at, word, side="right")) - 1]
                found.setdefault(tuple(normalised(text)), set()).update([] if owner is None else [owner])
        return found

    def hits(self, hashes: np.ndarray) -> Iterator[tuple[int, int, dict[tuple[bytes, ...], set[str]]]]:
        """(first word, length, words and items) of every window whose hash is in the set."""
        for n, (keys, _, marks) in self.windows.items():
            runs = run_hashes(hashes, n)
            near = np.flatnonzero(marks[(runs >> np.uint64(64 - _BITS)).astype(np.int64)])
            place = np.minimum(np.searchsorted(keys, runs[near]), len(keys) - 1)
            for k in near[keys[place] == runs[near]].tolist():
                yield k, n, self._owners(n, int(runs[k]))


#: (first word, last word + 1, first byte, last byte + 1)
Span = tuple[int, int, int, int]


def _judge(column: pa.Array, windows: BenchmarkWindows) -> Iterator[tuple[int, list[Span], set[str]]]:
    """(words, hit spans, items) of each text."""
    data, at = text_bytes(column)
    words = split_words(data, at, ALPHANUMERIC)
    change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    items: dict[int, set[str]] = defaultdict(set)
    for first, length, owners in windows.hits(words.hashes):
        row = int(np.searchsorted(words.at, first, side="right")) - 1
        if first + length > words.at[row + 1]:
            continue
        text = data[words.starts[first]:words.ends[first + length - 1]].tobytes()
        ids = owners.get(tuple(normalised(text)))
        if ids is not None:
            change[first] += 1
            change[first + length] -= 1
            items[row] |= ids
    hit = np.cumsum(change[:-1]) > 0
    for row in range(len(column)):
        lo, hi = int(words.at[row]), int(words.at[row + 1])
        if row not in items:
            yield hi - lo, [], set()
            continue
        own = np.flatnonzero(np.diff(np.concatenate([[False], hit[lo:hi], [False]]).astype(np.int8))).tolist()
        yield hi - lo, [(a, b, int(words.starts[lo + a] - at[row]), int(words.ends[lo + b - 1] - at[row]))
                        for a, b in zip(own[::2], own[1::2])], items[row]


def united(spans: list[Span]) -> list[Span]:
    """Spans from several passes as runs that neither touch nor overlap."""
    out: list[Span] = []
    for a, b, start, end in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]), out[-1][2], max(end, out[-1][3]))
        else:
            out.append((a, b, start, end))
    return out


def _is_contaminated(n_words: int, spans: list[Span]) -> bool:
    hit = sum(b - a for a, b, _, _ in spans)
    return hit > 0 and CONTAMINATED_ONE_IN * hit >= n_words


def _sets(benchmark: DataFrame, window: int) -> Iterator[BenchmarkWindows]:
    """The benchmark's windows, as many items at a time as one set may hold."""
    items = benchmark.select("item_id", "text")
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-chars // SET_CHARS) or 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    for k in range(passes):
        yield BenchmarkWindows([tuple(r) for r in items.filter(part == k).collect()], window)


def _result(ids: pa.Array, judged: list[tuple[int, list[Span], set[str]]]) -> pa.RecordBatch:
    rows = []
    for n, spans, items in judged:
        ordered = sorted(items)
        digest = hashlib.sha256(",".join(ordered).encode()).hexdigest()
        rows.append((n, sum(b - a for a, b, _, _ in spans), len(ordered), digest, _is_contaminated(n, spans), ordered,
                     [{"start": start, "end": end} for _, _, start, end in spans]))
    return pa.RecordBatch.from_arrays([ids, *(pa.array(c, t) for c, t in zip(zip(*rows), _TYPES))], names=_NAMES)


def _text_key() -> Column:
    return F.xxhash64("text", F.length("text"))


def _in_passes(documents: DataFrame, sets: list) -> DataFrame:
    """Judges the documents against several sets, a pass for each, and unites what they find."""
    spans = "array<struct<a: long, b: long, start: long, end: long>>"

    def scan(shared):
        def look(batches):
            for batch in batches:
                for part in small_slices(batch, 2):
                    judged = list(_judge(part.column(2), shared.value))
                    yield pa.RecordBatch.from_arrays([
                        part.column(0), part.column(1), pa.array([n for n, _, _ in judged], pa.int64()),
                        pa.array([[dict(zip(("a", "b", "start", "end"), s)) for s in x] for _, x, _ in judged], _SPANS),
                        pa.array([sorted(i) for _, _, i in judged], pa.list_(pa.string()))],
                        names=["doc_id", "text_key", "n_words", "spans", "items"])
        return look

    def unite(batches):
        for batch in batches:
            judged = [(n, united([tuple(s.values()) for s in x]), set(i)) for n, x, i in zip(
                *(batch.column(k).to_pylist() for k in (1, 2, 3)))]
            if judged:
                yield _result(batch.column(0), judged)

    texts = documents.select(F.col("doc_id").cast("long"), _text_key().alias("text_key"), "text")
    found = None
    for shared in sets:
        part = texts.mapInArrow(scan(shared), f"doc_id long, text_key long, n_words long, spans {spans}, items array<string>")
        found = part if found is None else found.unionByName(part)
    # Rows with the same id and text have the same hits and come back as often as they came.
    merged = found.groupBy("doc_id", "text_key", "n_words").agg(
        F.flatten(F.collect_set("spans")).alias("spans"), F.flatten(F.collect_set("items")).alias("items"),
        (F.count(F.lit(1)) / len(sets)).cast("int").alias("rows"))
    return merged.withColumn("row", F.explode(F.sequence(F.lit(1), "rows"))).select(
        "doc_id", "n_words", "spans", "items").mapInArrow(unite, OVERLAP_SCHEMA)


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Hit words, benchmark items and hit byte spans of every document.

    A window is ``window`` consecutive words of an item, or the whole item if
    it has fewer.  One row comes back for each input row, repeated rows and
    rows without an id included.  Null and empty texts have no words, no hits
    and are never contaminated; items without words match nothing; an item
    without an id marks words but is not listed.
    """
    context = documents.sparkSession.sparkContext
    sets = [context.broadcast(windows) for windows in _sets(benchmark, window)]
    if len(sets) > 1:
        return _in_passes(documents, sets)

    def scan(batches):
        for batch in batches:
            for part in small_slices(batch, 1):
                yield _result(part.column(0), list(_judge(part.column(1), sets[0].value)))

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, OVERLAP_SCHEMA)


_NAMES = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "item_ids", "hit_spans"]
_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.list_(pa.string()),
          pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
_SPANS = pa.list_(pa.struct([(name, pa.int64()) for name in ("a", "b", "start", "end")]))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents, all columns as they are, without the contaminated ones."""
    context = documents.sparkSession.sparkContext
    sets = [context.broadcast(windows) for windows in _sets(benchmark, window)]
    text = documents.columns.index("text")
    if len(sets) > 1:
        judged = _in_passes(documents.select(_text_key().alias("doc_id"), "text"), sets)
        hit = judged.filter("contaminated").select("doc_id").distinct()
        rows = documents.select(F.struct("*").alias("row"), _text_key().alias("text_key"))
        return rows.join(hit, F.col("text_key") == F.col("doc_id"), "left_anti").select("row.*")

    def keep(batches):
        for batch in batches:
            for part in small_slices(batch, text):
                clean = [not _is_contaminated(n, spans) for n, spans, _ in _judge(part.column(text), sets[0].value)]
                yield part.filter(pa.array(clean, pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)
