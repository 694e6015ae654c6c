"""Mixes sources to target weights in whole blocks of words.

Each source gets a target number of words from its weight.  The words to take
are dealt in equal blocks: first to the sources, then to shards within each
source, both by the highest quotients of Sainte-Lague apportionment.  Within
a shard the documents stand in seeded order and the mix takes blocks from the
front, starting over when it wants more than the shard holds.  All steps are
Spark expressions; no window spans more than one shard's documents or the
list of sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 64
SHARD_DOCUMENTS = 2000
SEED = 17


def word_count(text: Column) -> Column:
    """Number of words between blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, share: float = 1.0, weights: tuple[int, ...] = WEIGHTS,
                   repeats: int = MAX_REPEATS) -> DataFrame:
    """Adds ``target``: the words each source should give.

    ``sources`` has one row per source with ``place`` (1, 2, ...) and
    ``source_size``.  The weights repeat along the places.  A target stops at
    ``repeats`` times the source's size and the excess goes to the others by
    weight.  Sorted by size over weight, the sources that reach their limit
    come first; so the level, the words per unit of weight of all others, is
    the first one that the next source can bear.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    limited = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(repeats))
    by_need = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy()) * share
    level = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    found = limited.withColumn("level", level).withColumn(
        "level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(
            (F.col("cap") / F.col("weight")).alias("need"), "place", "level"))).over(Window.partitionBy())["level"])
    return found.withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))).drop(
        "weight", "cap", "level")


def apportion(parties: DataFrame, votes: str, seats: Column, within: list[str], order: list[str]) -> DataFrame:
    """Adds ``quota``: each party's part of ``seats`` by Sainte-Lague.

    Seats go one at a time to the party with the highest votes / (2 k + 1),
    k being the seats it has.  Almost all of them are safe: a party's share,
    rounded, less a margin for how far rounding can move the total.  Only the
    few seats around that number are ranked by their quotients.
    """
    group = Window.partitionBy(*within)
    share = F.try_divide(F.col(votes).cast("double"), F.sum(votes).over(group))
    margin = F.ceil(F.count(F.lit(1)).over(group) * F.col("share") / 2).cast("long") + 2
    sized = (
        parties.withColumn("share", F.coalesce(share, F.lit(0.0))).withColumn("seats", seats.cast("long"))
        .withColumn("margin", margin)
        .withColumn("safe", F.greatest(F.lit(0), F.round(F.col("share") * F.col("seats")).cast("long") - F.col("margin")))
    )
    open_seats = F.col("seats") - F.sum("safe").over(group)
    asked = sized.withColumn("open", open_seats).withColumn(
        "seat", F.explode(F.sequence(F.col("safe"), F.col("safe") + 2 * F.col("margin"))))
    ranked = Window.partitionBy(*within).orderBy(F.desc("quotient"), *order)
    won = asked.withColumn("quotient", F.col(votes) / (2 * F.col("seat") + 1)).withColumn(
        "won", ((F.row_number().over(ranked) <= F.col("open")) & (F.col("quotient") > 0)).cast("long"))
    return won.groupBy(*parties.columns).agg((F.first("safe") + F.sum("won")).alias("quota"))


def mix_sources(documents: DataFrame, share: float = 1.0, weights: tuple[int, ...] = WEIGHTS,
                repeats: int = MAX_REPEATS, block: int = BLOCK_WORDS, seed: int = SEED) -> DataFrame:
    """Words that the mix takes from every document.

    Sources are weighted in code point order, null last.  ``taken`` counts
    repeats, can end inside a document at a block's end, and never exceeds
    ``repeats`` times the document's size.  Reruns give the same rows.  One
    row comes back for each input row; null and empty texts have size 0 and
    give nothing; rows with the same id and size are interchangeable.
    """
    key = F.concat(F.when(F.col("source").isNull(), "1").otherwise("0"), F.coalesce("source", F.lit("")))
    sized = documents.select(F.col("doc_id").cast("long"), "source", "text").select(
        "doc_id", key.alias("key"), word_count(F.col("text")).alias("size"))
    sized = sized.checkpoint()

    totals = sized.groupBy("key").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_rows"))
    places = totals.withColumn("place", F.row_number().over(Window.orderBy("key")))
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block)
    sources = apportion(source_targets(places, share, weights, repeats), "target", blocks, [], ["place"])
    sources = sources.withColumnRenamed("quota", "source_blocks").withColumn(
        "shards", F.ceil(F.col("source_rows") / SHARD_DOCUMENTS)).checkpoint()

    dealt = sized.join(F.broadcast(sources.select("key", "shards")) if sources.count() <= 100_000 else
                       sources.select("key", "shards"), "key").withColumn(
        "place_in_line", F.xxhash64("doc_id", F.lit(seed))).withColumn(
        "shard", F.pmod(F.xxhash64("place_in_line", F.lit(seed)), "shards"))
    shards = dealt.groupBy("key", "shard").agg(F.sum("size").alias("shard_size"))
    quotas = apportion(shards.join(sources, "key"), "shard_size", F.col("source_blocks"), ["key"], ["shard"])
    wanted = F.least(F.col("quota") * block, F.col("shard_size") * repeats)
    quotas = quotas.select("key", "shard", "shard_size", "source_size", "target", wanted.alias("wanted"))

    line = Window.partitionBy("key", "shard").orderBy("place_in_line", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = dealt.withColumn("end", F.sum("size").over(line)).join(quotas, ["key", "shard"])
    rounds = F.when(F.col("shard_size") > 0, F.floor(F.col("wanted") / F.col("shard_size"))).otherwise(0)
    rest = F.col("wanted") - rounds * F.col("shard_size")
    part = F.greatest(F.lit(0), F.least("end", rest) - (F.col("end") - F.col("size")))
    return placed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * rounds + part).cast("long").alias("taken"),
        F.when(F.col("key").startswith("0"), F.substring("key", 2, 2**31 - 1)).alias("source"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents that the mix takes, all columns as they are, with the words to take as ``taken``.

    Rows with equal ids and sizes share what the mix takes of them evenly.  A
    column ``taken`` that the table has already is replaced.
    """
    quotas = mix_sources(documents).groupBy("doc_id", "size").agg(F.floor(F.avg("taken")).alias("taken")).filter("taken > 0")
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("row_id"),
                            word_count(F.col("text")).alias("row_size"))
    same = F.col("row_id").eqNullSafe(F.col("doc_id")) & (F.col("row_size") == F.col("size"))
    kept = [F.col("row").getField(c).alias(c) for c in documents.columns if c != "taken"]
    return rows.join(quotas, same).select(*kept, "taken")
