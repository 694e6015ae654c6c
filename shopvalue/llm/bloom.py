"""Bloom filters built by the cluster and held by every task.

The filter is an array of segments.  A key's upper bits choose its segment,
so each partition fills whole segments on its own and only finished segments
reach the driver, never keys.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopvalue.llm.words import mix

SEGMENT_BYTES = 1 << 16
PROBES = 4
BITS_PER_KEY = 12
#: No filter is larger; with more keys it only answers "perhaps" more often.
MAX_BYTES = 128 << 20


def _segment(keys: np.ndarray, segments: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)


def _bits(keys: np.ndarray):
    """The probed bits of each key within its segment, one array per probe."""
    spread = mix(keys)
    step = (spread >> np.uint64(32)) | np.uint64(1)
    for _ in range(PROBES):
        yield (spread & np.uint64(SEGMENT_BYTES * 8 - 1)).astype(np.int64)
        spread = spread + step


class BloomFilter:
    """Tells for 64-bit keys whether they may have been put in; never misses one."""

    def __init__(self, segments: np.ndarray):
        self.segments = segments

    def __contains__(self, key: int) -> bool:
        return bool(self.contains(np.array([key], dtype=np.uint64))[0])

    def contains(self, keys: np.ndarray) -> np.ndarray:
        flat, base = self.segments.reshape(-1), _segment(keys, len(self.segments)) * SEGMENT_BYTES
        alive = np.arange(len(keys))
        for bit in _bits(keys):
            at = bit[alive]
            alive = alive[flat[base[alive] + (at >> 3)] >> (at & 7).astype(np.uint8) & np.uint8(1) > 0]
        found = np.zeros(len(keys), dtype=bool)
        found[alive] = True
        return found


def build_filter(keys: DataFrame, count: int, max_bytes: int = MAX_BYTES) -> BloomFilter:
    """A filter with the values of the one long column of ``keys``.

    ``count`` is their number; it sizes the filter up to ``max_bytes``.
    """
    segments = max(1, min(max_bytes // SEGMENT_BYTES, -(-count * BITS_PER_KEY // (SEGMENT_BYTES * 8))))

    def fill(batches):
        own: dict[int, np.ndarray] = {}
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            places = _segment(values, segments)
            order = np.argsort(places, kind="stable")
            values, places = values[order], places[order]
            cuts = np.flatnonzero(np.diff(places, prepend=-1, append=-1))
            for a, b in zip(cuts[:-1], cuts[1:]):
                bitmap = own.setdefault(int(places[a]), np.zeros(SEGMENT_BYTES, dtype=np.uint8))
                for bit in _bits(values[a:b]):
                    np.bitwise_or.at(bitmap, bit >> 3, np.uint8(1) << (bit & 7).astype(np.uint8))
        for place, bitmap in own.items():
            yield pa.RecordBatch.from_arrays([pa.array([place], pa.int64()), pa.array([bitmap.tobytes()], pa.binary())],
                                             names=["segment", "bitmap"])

    upper = F.shiftrightunsigned(F.col(keys.columns[0]), 32)
    dealt = keys.repartition(F.shiftrightunsigned(upper * F.lit(segments), 32))
    table = np.zeros((segments, SEGMENT_BYTES), dtype=np.uint8)
    for place, bitmap in dealt.mapInArrow(fill, "segment long, bitmap binary").toLocalIterator():
        table[place] |= np.frombuffer(bitmap, dtype=np.uint8)
    return BloomFilter(table)
