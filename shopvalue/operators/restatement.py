"""How far a month's figures moved after it ended."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopvalue.operators.dedup import GROUP_COLUMNS, survivor_values
from shopvalue.operators.monthly import keyed_commerce
from shopvalue.sources.export import shard_date


def _as_of(sessions: DataFrame) -> DataFrame:
    """Each version of an order or refund that counts in its month now, at the month's close, or both.

    A version counts at close if it had arrived by the month's last day and no
    better one had.  With the versions of a group ordered from best to worst,
    the earliest arrival among those before a row tells just that, so one pass
    answers for every month end.  Copies that differ only in their shard fall
    together before the shuffle.
    """
    values = {f"_v{k}": v for k, v in enumerate(survivor_values()[:-1])}
    usd = F.when(F.col("event_name") == "purchase", F.coalesce("ecommerce.purchase_revenue_in_usd", F.lit(0.0))).otherwise(
        -F.coalesce("ecommerce.refund_value_in_usd", F.lit(0.0)))
    versions = keyed_commerce(sessions).select(
        *GROUP_COLUMNS, *[v.alias(name) for name, v in values.items()], "month", "event_name", usd.alias("usd"), "arrived",
    ).groupBy(*GROUP_COLUMNS, *values, "month", "event_name", "usd").agg(F.min("arrived").alias("arrived"))
    best_first = Window.partitionBy(*GROUP_COLUMNS).orderBy(*[F.desc_nulls_last(name) for name in values])
    better = F.min("arrived").over(best_first.rowsBetween(Window.unboundedPreceding, -1))
    closed = F.last_day("month")
    return versions.select(
        "month", "event_name", "usd", (F.row_number().over(best_first) == 1).alias("now"),
        (F.coalesce(F.col("arrived") <= closed, F.lit(False)) & F.coalesce(better > closed, F.lit(True))).alias("at_close"))


def month_close_restatement(sessions: DataFrame) -> DataFrame:
    """Events, orders, refunds and net revenue of each month: at its last day, and over all shards.

    A row arrives on the date of its shard.  Without a valid one it counts
    only in the figures of now.
    """
    arriving = sessions.withColumn("arrived", shard_date(F.col("source_table")))
    events = arriving.groupBy("month").agg(
        F.count_if(F.col("arrived") <= F.last_day("month")).alias("events_at_close"), F.count(F.lit(1)).alias("events_now"))

    def figures(when: str) -> list[Column]:
        chosen = F.col(when)
        return [F.count_if(chosen & (F.col("event_name") == "purchase")).alias(f"orders_{when}"),
                F.count_if(chosen & (F.col("event_name") == "refund")).alias(f"refund_events_{when}"),
                F.sum(F.when(chosen, F.col("usd")).otherwise(0.0)).alias(f"net_revenue_usd_{when}")]

    commerce = _as_of(arriving).where("now OR at_close").groupBy("month").agg(*figures("at_close"), *figures("now"))
    joined = events.join(commerce, "month", "left")
    return joined.select("month", "events_at_close", "events_now", *[
        F.coalesce(f"{figure}_{when}", F.lit(0)).alias(f"{figure}_{when}")
        for figure in ("orders", "refund_events", "net_revenue_usd") for when in ("at_close", "now")]).orderBy("month")
