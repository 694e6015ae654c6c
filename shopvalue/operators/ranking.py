"""Global ranking without a one-task window.

``ntile`` and ``row_number`` over an unpartitioned window send every row to a
single task.  Here the rows are sorted once with Spark's range-partitioned
sort, the sorted frame is checkpointed so its partitions are fixed, each row
gets its position inside its partition from ``monotonically_increasing_id``
(partition index in the upper bits, position in the lower 33), and the sizes
of the partitions, a table with one row per partition, give each partition's
starting offset.  The global rank is offset + position + 1.  Only the
per-partition counts meet in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopvalue.session import checkpoint_root

_POSITION_BITS = 33


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "value_rank",
                total_col: str | None = None) -> DataFrame:
    """Add a 1-based rank over the whole frame in the given total order.

    The order must be total (end with a unique column) for the rank to be
    deterministic.  When ``total_col`` is given, the row count is added too.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    with_id = ordered.withColumn("_mid", F.monotonically_increasing_id())
    located = (with_id
               .withColumn("_pid", F.shiftright(F.col("_mid"), _POSITION_BITS))
               .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)))
               .drop("_mid"))
    offsets = _offsets(located.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")))
    ranked = located.join(F.broadcast(offsets), "_pid")
    ranked = ranked.withColumn(rank_col, (F.col("_offset") + F.col("_pos") + 1).cast("bigint"))
    if total_col is not None:
        ranked = ranked.withColumn(total_col, F.col("_total").cast("bigint"))
    return ranked.drop("_pid", "_pos", "_offset", "_total")


def _offsets(sizes: DataFrame) -> DataFrame:
    """Rows before each partition and in all, from one size for each partition."""
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(
        "_pid",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"),
    )


def bucket_of(rank: Column, total: Column, buckets: int) -> Column:
    """Bucket 1..n of a 1-based rank, sized as ``ntile``: the first
    ``total mod n`` buckets hold one row more than the rest."""
    n = F.lit(buckets).cast("bigint")
    q = F.floor(total / n).cast("bigint")
    m = (total % n).cast("bigint")
    big = m * (q + 1)
    small_bucket = m + F.floor((rank - big - 1) / F.nullif(q, F.lit(0))).cast("bigint") + 1
    return (F.when(rank <= big, F.floor((rank - 1) / (q + 1)).cast("bigint") + 1)
             .otherwise(small_bucket))


def exact_quantiles(df: DataFrame, value: str, percents: list[int],
                    percent_col: str = "q_percent", value_col: str = "net_value") -> DataFrame:
    """Exact quantiles: for each percent p, the value at ascending rank
    ``ceil(p / 100 * count)``, the smallest value with at least that share of
    rows at or below it.  Rows with a NULL value are left out.

    Equal values are counted before the sort, so a value that most rows share
    is one row of it.
    """
    checkpoint_root(df.sparkSession)
    counts = df.where(F.col(value).isNotNull()).groupBy(F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    ordered = counts.orderBy("_v").checkpoint(eager=True).withColumn(
        "_pid", F.shiftright(F.monotonically_increasing_id(), _POSITION_BITS))
    offsets = _offsets(ordered.groupBy("_pid").agg(F.sum("_n").alias("_n")))
    up_to = F.sum("_n").over(Window.partitionBy("_pid").orderBy("_v"))
    ranked = ordered.withColumn("_up_to", up_to).join(F.broadcast(offsets), "_pid").withColumn(
        "_last", F.col("_offset") + F.col("_up_to"))
    wanted = F.array(*[F.lit(p) for p in percents])

    def falls_here(percent: Column) -> Column:
        rank = F.floor((percent * F.col("_total") + 99) / 100)  # rounded up
        return (rank <= F.col("_last")) & (rank > F.col("_last") - F.col("_n"))

    targets = ranked.select("_v", F.explode(F.filter(wanted, falls_here)).alias(percent_col))
    return targets.select(F.col(percent_col).cast("bigint").alias(percent_col),
                          F.col("_v").alias(value_col))
