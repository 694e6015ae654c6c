"""Groups documents whose word shingles overlap.

Two documents link if the Jaccard similarity of their shingle sets reaches a
threshold.  The join finds every such pair in three steps:

1. A document that has too many shingles of its own cannot reach the
   threshold with any other.  Counting the owners of a fixed part of all
   shingles rules out most documents.  Of equal sets, one is counted.
2. The rest are ordered by how rare their shingles are.  Linked documents
   share one of their rarest, so following those gives families that no link
   leaves.
3. Within a family, T-occurrence search: each document asks for all others
   that have at least T of its shingles.  Short inverted lists are merged;
   long ones are skipped and only looked up for the documents that the short
   ones left over (DivideSkip).  Long lists are held as a matrix, whose
   product with itself has the answers for many documents at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopvalue.llm.bloom import build_filter
from shopvalue.llm.components import block_roots, connected_components, tiles
from shopvalue.llm.words import SPACED, mix, run_hashes, small_slices, split_words, text_bytes
from shopvalue.operators.ranking import global_rank

WORDS = 5
PERCENT = 80
#: Documents of a family that are searched together, if they have ``BLOCK_SHINGLES`` each.
BLOCK = 2048
BLOCK_SHINGLES = 512
#: An inverted list is long if it has more than one in so many documents.
LONG = 8
ASKED_AT_ONCE = 256
#: Shingles whose owners are counted first, as a multiple of those that a linked document may have to itself.
COUNTED = 1.875


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    found = split_words(*text_bytes(column), SPACED)
    runs = run_hashes(found.hashes, words)
    sets = []
    for a, b in zip(found.at[:-1].tolist(), found.at[1:].tolist()):
        if b - a >= words:
            sets.append(np.unique(runs[a:b - words + 1]))
        else:
            sets.append(run_hashes(found.hashes[a:b], b - a) if b > a else np.empty(0, np.uint64))
    return sets


def _least_overlap(size: Column, percent: int) -> Column:
    """Shingles that any linked document shares with one of this size."""
    return F.ceil(size * percent / 100).cast("long")


def _sizes(words: int):
    def scan(batches):
        for batch in batches:
            for part in small_slices(batch, 1):
                sets = shingle_sets(part.column(1), words)
                sums = [[int(f(s).sum(dtype=np.uint64)) for s in sets] for f in (mix, lambda s: mix(s ^ np.uint64(0xA5A5A5A5)))]
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                    *(pa.array(np.array(x, dtype=np.uint64).view(np.int64)) for x in sums)],
                    names=["doc_id", "n_shingles", "sum1", "sum2"])
    return scan


def _counted(wanted, words: int, percent: int):
    share = min(0.999, max(0.05, COUNTED * (100 - percent) / 100))
    limit = np.uint64(int(share * 2**64))

    def scan(batches):
        for batch in batches:
            for part in small_slices(batch, 1):
                part = _with_ids(part, wanted)
                sets = [s[:np.searchsorted(s, limit)] for s in shingle_sets(part.column(1), words)]
                ids = np.repeat(part.column(0).to_numpy(), [len(s) for s in sets])
                shingles = np.concatenate([np.empty(0, np.uint64), *sets])
                yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), pa.array(ids)], names=["shingle", "doc_id"])
    return scan


def _keys(ids: np.ndarray) -> np.ndarray:
    return mix(ids.view(np.uint64) + np.uint64(77))


def _id_keys(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(_keys(batch.column(0).to_numpy()).view(np.int64))], names=["key"])


def _id_filter(ids: DataFrame):
    """A filter, held by every task, of the one column of ``ids``."""
    return ids.sparkSession.sparkContext.broadcast(build_filter(ids.mapInArrow(_id_keys, "key long"), ids.count()))


def _with_ids(part: pa.RecordBatch, wanted) -> pa.RecordBatch:
    return part.filter(pa.array(wanted.value.contains(_keys(part.column(0).to_numpy()))))


def _sets_of(wanted, words: int):
    def scan(batches):
        for batch in batches:
            for part in small_slices(batch, 1):
                part = _with_ids(part, wanted)
                sets = [s.view(np.int64) for s in shingle_sets(part.column(1), words)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "shingles"])
    return scan


def occurrence_search(sets: list[np.ndarray], side: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all linked pairs among some sets; with two sides, of those across them."""
    sizes = np.array([len(s) for s in sets])
    rows = np.repeat(np.arange(len(sets)), sizes)
    _, own, lengths = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    long = (lengths > 1) & (LONG * lengths > len(sets))
    inside = long[own]
    # Single precision counts exactly up to 2^24.
    held = np.zeros((len(sets), np.count_nonzero(long)), dtype=np.float32 if len(long) < 1 << 24 else np.float64)
    held[rows[inside], (np.cumsum(long) - 1)[own[inside]]] = 1
    skipped = np.bincount(rows[inside], minlength=len(sets))

    short = ~inside & (lengths[own] > 1)
    rows = rows[short]
    _, own, lengths = np.unique(own[short], return_inverse=True, return_counts=True)
    lists = np.split(rows[np.argsort(own, kind="stable")], np.cumsum(lengths)[:-1])
    asked = np.split(own, np.searchsorted(rows, np.arange(1, len(sets))))

    across = side.any() and not side.all()
    asking = np.flatnonzero(side == 0) if across else np.arange(len(sets))
    none = np.empty(0, np.int32)
    left, right = [none], [none]
    for first in range(0, len(asking), ASKED_AT_ONCE):
        some = asking[first:first + ASKED_AT_ONCE]
        for row, looked_up in zip(some, held[some] @ held.T):
            count = np.bincount(np.concatenate([none, *(lists[k] for k in asked[row])]), minlength=len(sets))
            near = np.flatnonzero(count >= -(-percent * sizes[row] // 100) - skipped[row])
            near = near[side[near] == 1] if across else near[near > row]
            near = near[100 * np.minimum(sizes[near], sizes[row]) >= percent * np.maximum(sizes[near], sizes[row])]
            shared = count[near] + looked_up[near].astype(np.int64)
            near = near[100 * shared >= percent * (sizes[near] + sizes[row] - shared)]
            left.append(np.full(len(near), row, dtype=np.int32))
            right.append(near.astype(np.int32))
    return np.concatenate(left), np.concatenate(right)


def _search(percent: int):
    def search(table: pa.Table) -> pa.Table:
        ids, copies, side = (table[c].to_numpy() for c in ("doc_id", "copies", "side"))
        order = np.argsort(ids)
        ids, copies, side = ids[order], copies[order], side[order]
        column = table["shingles"].combine_chunks()
        values, at = column.values.to_numpy().view(np.uint64), column.offsets.to_numpy()
        a, b = occurrence_search([values[at[k]:at[k + 1]] for k in order], side, percent)
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        linked, roots = links > 0, block_roots(a, b, len(ids))
        return pa.table({"doc_id": ids[linked], "root": ids[roots][linked], "links": links[linked].astype(np.int64)})
    return search


def shingle_groups(documents: DataFrame, words: int = WORDS, percent: int = PERCENT, block: int = BLOCK) -> DataFrame:
    """Shingles, links and component of every document.

    Words are what stands between blanks, with A-Z read as a-z.  Documents
    link if their shared shingles are at least ``percent`` per cent of all
    shingles of the two.  ``component_id`` is the smallest id reachable by
    links and ``n_links`` the number of other rows linked directly.  One row
    comes back for each input row.  Null texts and texts without words have no
    shingles and link with nothing, as do rows without an id; rows with the
    same id are one node of the graph.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    sizes = _measured(texts, words)
    differs = F.lit(False)
    for c in ("n_shingles", "sum1", "sum2"):
        differs = differs | (F.min(c) != F.max(c))
    repeated = sizes.dropna(subset=["doc_id"]).groupBy("doc_id").agg(differs.alias("differs")).filter("differs").select("doc_id")
    if repeated.head(1):
        return _groups_by_text(texts, repeated, words, percent, block)
    return _groups(texts, sizes, words, percent, block)


def _measured(texts: DataFrame, words: int) -> DataFrame:
    return texts.mapInArrow(_sizes(words), "doc_id long, n_shingles long, sum1 long, sum2 long").checkpoint()


def _groups_by_text(texts: DataFrame, repeated: DataFrame, words: int, percent: int, block: int) -> DataFrame:
    """Groups of a table in which some ids stand for several texts.

    Each text of such an id is compared under a number of its own, above all
    ids; afterwards the id holds its texts together.
    """
    keyed = texts.withColumn("text_key", F.xxhash64("text", F.length("text")))
    top = texts.agg(F.max("doc_id")).first()[0]
    numbers = global_rank(keyed.join(repeated, "doc_id").select("doc_id", "text_key").distinct(),
                          [F.col("doc_id"), F.col("text_key")], "place").select(
        F.col("doc_id").alias("id"), F.col("text_key").alias("key"), (F.col("place") + top).alias("own"))
    numbered = keyed.join(numbers, (F.col("doc_id") == F.col("id")) & (F.col("text_key") == F.col("key")), "left").select(
        F.coalesce("own", "doc_id").alias("doc_id"), "text").checkpoint()
    found = _groups(numbered, _measured(numbered, words), words, percent, block)
    named = found.join(numbers.select("id", "own"), F.col("doc_id") == F.col("own"), "left").select(
        F.coalesce("id", "doc_id").alias("doc_id"), "n_shingles", F.col("component_id").alias("part"), "n_links").checkpoint()
    smallest = named.groupBy("part").agg(F.min("doc_id").alias("first"))
    placed = named.join(smallest, "part", "left")
    whole = connected_components(placed.select("doc_id", "first"))
    return placed.join(whole, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"), "n_links")


def _groups(texts: DataFrame, sizes: DataFrame, words: int, percent: int, block: int) -> DataFrame:
    """Groups of texts with an id each."""
    known = texts.filter("doc_id IS NOT NULL")
    same = ["n_shingles", "sum1", "sum2"]
    classes = sizes.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(same).agg(
        F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies")).checkpoint()

    alone = known.mapInArrow(_counted(_id_filter(classes.select("first")), words, percent), "shingle long, doc_id long").groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("high")).filter("doc_id = high").groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("alone"))
    spare = F.col("n_shingles") - _least_overlap(F.col("n_shingles"), percent)
    open_sets = classes.join(alone, F.col("first") == F.col("doc_id"), "left").filter(
        F.coalesce("alone", F.lit(0)) <= spare).select("first", "n_shingles", "copies").checkpoint()
    sets = known.mapInArrow(_sets_of(_id_filter(open_sets.select("first")), words), "doc_id long, shingles array<long>").join(
        open_sets, (F.col("doc_id") == F.col("first")) & (F.size("shingles") == F.col("n_shingles"))).drop("first").dropDuplicates(
        ["doc_id", "n_shingles"]).checkpoint()

    owners = Window.partitionBy("shingle")
    # Shingles alike in owners and leader lead to the same place, so their order does not matter.
    shared = sets.select("doc_id", F.explode("shingles").alias("shingle")).select(
        "doc_id", F.count(F.lit(1)).over(owners).alias("owners"), F.min("doc_id").over(owners).alias("leader")).filter(
        "owners > 1").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("owners", "leader"))).alias("shared"))
    # Shingles without a second owner are the rarest and come first, but lead nowhere.
    rarest = spare + 1 - (F.col("n_shingles") - F.size("shared"))
    leaders = sets.select("doc_id", "n_shingles").join(shared, "doc_id").filter(rarest > 0).select(
        "doc_id", F.explode(F.array_distinct(F.slice("shared", F.lit(1), rarest.cast("int"))["leader"])).alias("leader"))
    families = connected_components(leaders)
    weight = F.greatest(F.lit(1.0), F.col("n_shingles") / BLOCK_SHINGLES)
    found = tiles(sets.join(families, F.col("doc_id") == F.col("node")).drop("node"), ["component"], "doc_id", block, weight).groupBy(
        "component", "tile").applyInArrow(_search(percent), "doc_id long, root long, links long").checkpoint()
    links = found.groupBy("doc_id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("doc_id", "root"))

    placed = classes.join(links, F.col("first") == links["doc_id"], "left").join(
        components, F.col("first") == F.col("node"), "left").select(
        *same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component"))
    placed = sizes.join(placed, same, "left")
    empty = F.col("component").isNull() | F.col("doc_id").isNull()
    return placed.select("doc_id", "n_shingles", F.when(empty, F.col("doc_id")).otherwise(F.col("component")).alias("component_id"),
                         F.when(empty, 0).otherwise(F.col("n_links")).cast("long").alias("n_links"))


def _split_by(filtered, inside: bool, column: int):
    def keep(batches):
        for batch in batches:
            ids = batch.column(column).fill_null(0).to_numpy().astype(np.int64)
            found = filtered.value.contains(_keys(ids)) & batch.column(column).is_valid().to_numpy(zero_copy_only=False)
            yield batch.filter(pa.array(found == inside))
    return keep


def first_of_groups(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The documents, all columns as they are, with only the smallest id of each group.

    Only documents that a filter of the dropped ids lets through are shuffled.
    Rows that repeat a kept id all stay.
    """
    groups = shingle_groups(documents, words, percent)
    dropped = groups.filter("doc_id <> component_id").select(F.col("doc_id").alias("dropped_id")).distinct().checkpoint()
    near = documents.sparkSession.sparkContext.broadcast(build_filter(
        dropped.mapInArrow(_id_keys, "key long"), dropped.count()))
    column = documents.columns.index("doc_id")
    clear = documents.mapInArrow(_split_by(near, False, column), documents.schema)
    asked = documents.mapInArrow(_split_by(near, True, column), documents.schema)
    return clear.unionByName(asked.join(dropped, asked["doc_id"] == dropped["dropped_id"], "left_anti"))
