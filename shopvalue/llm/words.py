"""Words of text columns as 64-bit hashes, cut straight from Arrow buffers.

A word is a maximal run of accepted bytes of the UTF-8 text, with A-Z read as
a-z.  Everything is computed on whole batches of texts with numpy, so no
Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

PIECE_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
TRANSFER_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
TRANSFER_BYTES = "2m"

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

#: Maps A-Z to a-z and leaves every other byte.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def _accept(rejected: Iterator[int]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[list(rejected)] = False
    return table


#: Runs of anything but blanks: space and the control characters 9 to 13.
SPACED = _accept([0x20, *range(0x09, 0x0E)])
#: Runs of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = _accept([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base & _MASK, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_BYTES = mix(np.frombuffer(LOWER, dtype=np.uint8).astype(np.uint64) + np.uint64(0x51ED270B))
_FORWARD = _powers(_BASE, PIECE_BYTES + 1)
_BACKWARD = _powers(pow(_BASE, -1, 1 << 64), PIECE_BYTES + 1)


class Words(NamedTuple):
    """hashes, starts and ends by word; row r owns the words at[r]:at[r + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    at: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the offset of each row; null is empty."""
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def _hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, accepted: np.ndarray) -> np.ndarray:
    values = np.where(accepted, _BYTES, np.uint64(0))
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        origin = starts[first]
        last = int(np.searchsorted(ends, origin + PIECE_BYTES, side="right"))
        if last <= first:  # one word longer than a piece
            total, factor = 0, 1
            for p in range(int(origin), int(ends[first]), PIECE_BYTES):
                part = values[data[p:min(p + PIECE_BYTES, int(ends[first]))]]
                total += factor * int((part * _FORWARD[:len(part)]).sum(dtype=np.uint64))
                factor = factor * pow(_BASE, PIECE_BYTES, 1 << 64) & _MASK
            out[first] = total & _MASK
            first += 1
            continue
        part = values[data[origin:ends[last - 1]]]
        part *= _FORWARD[:len(part)]
        at = starts[first:last] - origin
        out[first:last] = np.add.reduceat(part, at) * _BACKWARD[at]
        first = last
    return mix(out)


def split_words(data: np.ndarray, at: np.ndarray, accepted: np.ndarray) -> Words:
    """Cuts the rows of ``text_bytes`` into words; words never cross rows."""
    if len(data) == 0:
        none = np.empty(0, np.int64)
        return Words(np.empty(0, np.uint64), none, none, np.zeros(len(at), np.int64))
    inside = accepted[data]
    filled = at[:-1][at[:-1] < at[1:]]
    edge = np.empty(len(data), dtype=bool)
    edge[0] = True
    np.logical_not(inside[:-1], out=edge[1:])
    edge[filled] = True
    starts = np.flatnonzero(inside & edge)
    edge[-1] = True
    np.logical_not(inside[1:], out=edge[:-1])
    edge[filled[1:] - 1] = True
    ends = np.flatnonzero(inside & edge) + 1
    return Words(_hash(data, starts, ends, accepted), starts, ends, np.searchsorted(starts, at))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive words, in order."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = words[:n] + np.uint64(length)
    for k in range(1, length):
        out *= np.uint64(0xD1342543DE82EF95)
        out += words[k:k + n]
    return mix(out)


def small_slices(batch: pa.RecordBatch, text: int, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in order, about ``limit`` bytes of text at a time."""
    column = batch.column(text)
    if len(column) == 0:
        return
    ends = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64).cumsum()
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(first, last - first)
        first = last


def limit_transfers(spark: SparkSession) -> None:
    """Passes rows to Python by their bytes, not 10,000 at a time, unless the session has a limit of its own.

    Executors hold a batch several times over outside the heap, which long texts make costly.
    """
    if spark.conf.get(TRANSFER_CONF, None) is None:
        spark.conf.set(TRANSFER_CONF, TRANSFER_BYTES)
