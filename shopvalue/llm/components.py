"""Connected components of link tables, and of links within one block of rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def block_roots(left: np.ndarray, right: np.ndarray, count: int) -> np.ndarray:
    """The smallest place that each of ``count`` places reaches over the links."""
    root = np.arange(count)
    while True:
        before = root.copy()
        np.minimum.at(root, left, root[right])
        np.minimum.at(root, right, root[left])
        root = root[root]
        if np.array_equal(root, before):
            return root


def _oriented(high, low) -> list:
    return [F.greatest(high, low).alias("high"), F.least(high, low).alias("low")]


def _star(edges: DataFrame) -> DataFrame:
    """Links every node's larger neighbours to its smallest one, then the smaller ones too."""
    both = edges.select("high", "low").unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    lowest = both.groupBy("high").agg(F.min("low").alias("root")).select("high", F.least("high", "root").alias("root"))
    large = both.join(lowest, "high").filter("low > high").select(F.col("low").alias("high"), F.col("root").alias("low")).distinct()
    roots = large.groupBy("high").agg(F.min("low").alias("root"))
    small = large.join(roots, "high").select(F.explode(F.array("high", "low")).alias("high"), F.col("root").alias("low"))
    return small.filter("high <> low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node with a link; a component is named by its smallest node.

    ``edges`` has two long columns.  Links to the node itself are ignored,
    nulls are left out.  Each round shrinks the paths of the graph to stars,
    so their number grows with the logarithm of the longest path.
    """
    a, b = map(F.col, edges.columns)
    now = edges.filter(a != b).select(*_oriented(a, b)).distinct().checkpoint()
    mark = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")))
    last = now.agg(mark).first()
    while last[0][0]:
        now = _star(now).checkpoint()
        seen = now.agg(mark).first()
        if seen == last:
            break
        last = seen
    return now.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        now.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())


def tiles(rows: DataFrame, group: list[str], place: str, block: int, weight: Column | None = None) -> DataFrame:
    """Deals the rows of each group to tiles so that every two rows meet in one.

    Rows fall into blocks of about ``block`` by a hash of ``place``; a tile
    joins two blocks, or holds one alone.  With ``weight``, large rows count
    as several.  Adds ``tile`` and ``side``, the block's place in the tile.
    """
    total = F.count(F.lit(1)) if weight is None else F.sum(weight)
    sizes = rows.groupBy(*group).agg(F.ceil(total / block).alias("blocks"))
    dealt = rows.join(sizes, group).withColumn("own", F.pmod(F.xxhash64(place), "blocks"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    tile = F.concat_ws("-", F.least("own", "other"), F.greatest("own", "other"))
    return met.withColumn("tile", tile).withColumn("side", (F.col("own") > F.col("other")).cast("int")).drop(
        "blocks", "own", "other")
