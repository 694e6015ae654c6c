"""Merkle manifest of a document table: one root digest that any change to a row changes.

Every document is a leaf.  The leaves of a language, by id, are hashed in runs
of eight, level by level, and the languages' roots in the same way up to one
root.  A tree is held in aligned blocks of four levels, so a task sees at most
4096 nodes; the roots of blocks are the nodes of the next tier of blocks.

A block is a persistent tree.  A document that reads differently now gives a
version of its own: it shares every untouched node and copies only the nodes
above the leaf.  The version leaves the block as one new root, and the tiers
above continue it.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from shopvalue.operators.ranking import global_rank
from shopvalue.session import checkpoint_root

FAN_OUT = 8
BLOCK_LEVELS = 4
#: With more languages, their sizes are joined by a shuffle.
MAX_BROADCAST_TREES = 100_000
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

#: Nodes beside a path, lowest level first: those to its left and to its right, digests joined.
_STEPS = "array<struct<left: string, right: string>>"
_STEPS_TYPE = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))

Steps = list[tuple[str, str]]


def field_text(value: Column) -> Column:
    """A field as it is hashed: ``-`` for null, else its length in bytes, a colon and the value."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(**fields: Column) -> Column:
    """SHA-256 of a document's fields; those not given are read from the columns."""
    return F.sha2(F.concat(*[field_text(fields.get(name, F.col(name))) for name in FIELDS]), 256)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


class BlockTree:
    """The levels of one aligned block, leaves first.

    ``levels`` is how many levels of parents the block has; a last run of
    fewer than eight nodes still gets a parent.
    """

    def __init__(self, leaves: list[str], levels: int):
        self.nodes = [leaves]
        for _ in range(levels):
            below = self.nodes[-1]
            self.nodes.append([digest("".join(below[k:k + FAN_OUT])) for k in range(0, len(below), FAN_OUT)])

    @property
    def root(self) -> str:
        return self.nodes[-1][0]

    def steps(self, place: int) -> Steps:
        """The nodes that a version with another leaf at ``place`` shares beside its own path."""
        found = []
        for level in self.nodes[:-1]:
            first = place - place % FAN_OUT
            found.append(("".join(level[first:place]), "".join(level[place + 1:first + FAN_OUT])))
            place //= FAN_OUT
        return found


def version_root(leaf: str, steps: Steps) -> str:
    """The root of the version that has ``leaf`` at the end of these steps."""
    for left, right in steps:
        leaf = digest(left + leaf + right)
    return leaf


def _block_tree(own: pa.Table, block_levels: int) -> BlockTree:
    """The tree of a block's nodes in order; it ends early at the top of a small tree."""
    count, levels = own["total"][0].as_py(), 0
    while count > 1 and levels < block_levels:
        count, levels = -(-count // FAN_OUT), levels + 1
    return BlockTree(own["node"].to_pylist(), levels)


def _by_block(nodes: DataFrame, block_levels: int) -> GroupedData:
    return nodes.withColumn("block", F.floor(F.col("place") / FAN_OUT ** block_levels)).groupBy("tree", "block")


def _next_tier(nodes: DataFrame, block_levels: int) -> DataFrame:
    """The roots of all blocks, as nodes of the tier above."""
    def root(table: pa.Table) -> pa.Table:
        tree = _block_tree(table.sort_by("place"), block_levels)
        return pa.table({"tree": table["tree"][:1], "place": table["block"][:1], "node": pa.array([tree.root])})

    roots = _by_block(nodes.select("tree", "place", "total", "node"), block_levels).applyInArrow(
        root, "tree string, place long, node string")
    totals = nodes.groupBy("tree").agg(F.ceil(F.max("total") / FAN_OUT ** block_levels).alias("total"))
    return roots.join(totals, "tree")


def _steps_above(above: pa.Table) -> Steps:
    return [(s["left"], s["right"]) for s in above["steps"][0].as_py()] if above.num_rows else []


def _descend(nodes: DataFrame, above: DataFrame, block_levels: int) -> DataFrame:
    """Adds to each node all steps from it to the top of its tree.

    ``above`` has the steps from each block's root on, by tree and place.
    """
    schema = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("node", pa.string()), ("steps", _STEPS_TYPE)])

    def add(key, own: pa.Table, upper: pa.Table) -> pa.Table:
        own = own.sort_by("place")
        tree, rest = _block_tree(own, block_levels), _steps_above(upper)
        steps = [[{"left": a, "right": b} for a, b in tree.steps(k) + rest] for k in range(own.num_rows)]
        return pa.table([own["tree"], own["place"], own["node"], pa.array(steps, _STEPS_TYPE)], schema=schema)

    upper = above.select("tree", F.col("place").alias("block"), "steps")
    return _by_block(nodes, block_levels).cogroup(upper.groupBy("tree", "block")).applyInArrow(
        add, f"tree string, place long, node string, steps {_STEPS}")


def _climb(nodes: DataFrame, block_levels: int) -> tuple[DataFrame, DataFrame]:
    """The root of every tree, and the steps from each block of ``nodes`` to it."""
    tiers = [_next_tier(nodes, block_levels).checkpoint()]
    while tiers[-1].filter("total > 1").head(1):
        tiers.append(_next_tier(tiers[-1], block_levels).checkpoint())
    steps = tiers[-1].select("tree", "place", "node", F.array().cast(_STEPS).alias("steps"))
    for tier in reversed(tiers[:-1]):
        steps = _descend(tier, steps, block_levels)
    return tiers[-1].select("tree", "node"), steps


_RESULT = pa.schema([("doc_id", pa.int64()), ("leaf", pa.string()), ("subroot", pa.string()), ("root", pa.string()),
                     ("proof_sha256", pa.string()), ("folded_root", pa.string()), ("verified", pa.bool_())])


def _checked(nodes: DataFrame, frames: DataFrame, block_levels: int) -> DataFrame:
    """Checks the documents of every block against the root; ``frames`` has what lies above each block."""
    def judge(key, own: pa.Table, upper: pa.Table) -> pa.Table:
        own = own.sort_by("place")
        tree, rest = _block_tree(own, block_levels), _steps_above(upper)
        subroot, root = upper["subroot"][0].as_py(), upper["root"][0].as_py()
        proofs, folded = [], []
        for place, found in enumerate(own["found"].to_pylist()):
            steps = tree.steps(place) + rest
            proofs.append(digest("".join(left + right for left, right in steps)))
            folded.append(version_root(found, steps))
        n = own.num_rows
        return pa.table([own["doc_id"], own["node"], pa.array([subroot] * n), pa.array([root] * n), pa.array(proofs),
                         pa.array(folded), pa.array([f == root for f in folded])], schema=_RESULT)

    return _by_block(nodes, block_levels).cogroup(frames.groupBy("tree", "block")).applyInArrow(
        judge, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")


def verify_documents(documents: DataFrame, found: str = "found_text", block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Leaf, roots, proof and verdict of every document.

    ``text`` is the text as it was recorded, the column named by ``found`` the
    text as it reads now.  ``proof_sha256`` is the digest of all nodes beside
    the document's path; ``folded_root`` is the root of the version that has
    the document as it reads now, and ``verified`` tells whether it is the
    recorded root.  Rows with the same id stand in the order of their digests
    and those without one first.  An empty table gives no rows; a null and an
    empty text are different documents.
    """
    checkpoint_root(documents.sparkSession)
    leaves = documents.select(
        F.col("doc_id").cast("long"), F.concat(F.lit("="), "lang").alias("lang"), leaf_digest().alias("node"),
        leaf_digest(text=F.col(found)).alias("found")).withColumn("tree", F.coalesce("lang", F.lit(""))).drop("lang")
    ranked = global_rank(leaves.checkpoint(), [F.col("tree"), F.col("doc_id").asc_nulls_first(), F.col("node"), F.col("found")],
                         "place")
    sizes = ranked.groupBy("tree").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("total")).checkpoint()
    few = sizes.count() <= MAX_BROADCAST_TREES
    nodes = ranked.join(F.broadcast(sizes) if few else sizes, "tree").withColumn("place", F.col("place") - F.col("first")).drop("first").checkpoint()

    subroots, within = _climb(nodes, block_levels)
    languages = subroots.select(
        F.lit("").alias("tree"), (F.row_number().over(Window.orderBy("tree")) - 1).cast("long").alias("place"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("total"), "node", F.col("tree").alias("language")).checkpoint()
    roots, across = _climb(languages, block_levels)
    beyond = _descend(languages, across, block_levels).join(languages.select("place", "language"), "place").select(
        F.col("language").alias("tree"), F.col("node").alias("subroot"), F.col("steps").alias("outer"))
    frames = within.drop("node").join(beyond, "tree").crossJoin(F.broadcast(roots.select(F.col("node").alias("root")))).select(
        "tree", F.col("place").alias("block"), F.concat("steps", "outer").alias("steps"), "subroot", "root")
    return _checked(nodes, frames, block_levels)
