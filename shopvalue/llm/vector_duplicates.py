"""Near-duplicate vectors by exact cosine, found through 8-bit products.

Vectors of one label meet in tiles.  A tile multiplies its vectors as 8-bit
integers first.  The length of what rounding took from a vector bounds the
error of all its products, so only pairs that could reach the threshold are
computed again in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopvalue.llm.components import block_roots, connected_components, tiles

MIN_COSINE = 0.98
BLOCK = 1024
#: Pairs computed in double precision at a time.
PAIRS = 1 << 17


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, their scale and the length of the rounding error of unit vectors."""
    scale = np.abs(unit).max(axis=1) / 127
    small = np.rint(unit / scale[:, None]).astype(np.int8)
    return small, scale, np.linalg.norm(unit - small * scale[:, None], axis=1)


def near_pairs(vectors: np.ndarray, side: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, int]:
    """Places of all pairs with at least the given cosine, and how many were computed in full.

    With two sides, only pairs across them count.
    """
    norms = np.linalg.norm(vectors, axis=1)
    unit = vectors / norms[:, None]
    small, scale, error = quantised(unit)
    # Sums of 8-bit products are whole numbers that float32 holds exactly up to 2**24.
    small = small.astype(np.float32 if vectors.shape[1] * 127**2 < 2**24 else np.float64)
    first, second = (np.flatnonzero(side == 0), np.flatnonzero(side == 1)) if side.any() and not side.all() else [np.arange(len(side))] * 2
    about = (small[first] @ small[second].T) * scale[first, None] * scale[None, second]
    about += error[first, None] + (1 + error[first, None]) * error[None, second] + 1e-5
    a, b = np.nonzero(about >= least)
    a, b = first[a], second[b]
    if first is second:
        a, b = a[a < b], b[a < b]
    sure = [np.empty(0, bool)]
    for k in range(0, len(a), PAIRS):
        i, j = a[k:k + PAIRS], b[k:k + PAIRS]
        sure.append(np.einsum("ij,ij->i", vectors[i], vectors[j]) / (norms[i] * norms[j]) >= least)
    sure = np.concatenate(sure)
    return a[sure], b[sure], len(a)


def _compare(least: float):
    def compare(table: pa.Table) -> pa.Table:
        ids, copies, side = (table[c].to_numpy() for c in ("vec_id", "copies", "side"))
        order = np.argsort(ids)
        ids, copies, side = ids[order], copies[order], side[order]
        vectors = table["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)[order]
        a, b, _ = near_pairs(vectors, side, least)
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        linked = links > 0
        roots = block_roots(a, b, len(ids))
        return pa.table({"vec_id": ids[linked], "root": ids[roots][linked], "links": links[linked].astype(np.int64)})
    return compare


def vector_duplicates(embeddings: DataFrame, least: float = MIN_COSINE, block: int = BLOCK) -> DataFrame:
    """Links and component of every vector.

    Vectors link if their labels are equal and their cosine is at least
    ``least``.  Equal vectors of a label are compared once and count as linked
    rows.  Vectors that are null, empty, all zero, or have null, NaN or
    infinite components, and rows without id or label, link with nothing, as
    do vectors of different lengths.  One row comes back for each input row;
    ``kept`` marks the first of each component.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    sound = F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", finite)
                       & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("key", F.when(sound, F.sha2(F.concat_ws(",", "embedding"), 256)))
    same = rows.filter("key IS NOT NULL").groupBy("label", "key").agg(
        F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"), F.min("embedding").alias("embedding")).checkpoint()

    single = same.select(F.struct("label", F.size("embedding").alias("size")).alias("kind"), F.col("first").alias("vec_id"), "copies", "embedding")
    found = tiles(single, ["kind"], "vec_id", block).groupBy("kind", "tile").applyInArrow(
        _compare(least), "vec_id long, root long, links long").checkpoint()
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("vec_id", "root"))

    classes = same.select("label", "key", "first", "copies").join(
        links, F.col("first") == links["vec_id"], "left").join(components, F.col("first") == F.col("node"), "left").select(
        "label", "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"))
    return rows.select("vec_id", "label", "key").join(classes, ["label", "key"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(False)).alias("kept"))
