"""Orders, buyers and revenue by month, platform and currency at every level of detail."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVELS = ("month", "platform", "currency")
_SUMS = ("orders", "refund_events", "gross_local", "refund_local", "gross_usd", "refund_usd")


def _amount(event: str, field: str) -> Column:
    return F.sum(F.when(F.col("event_name") == event, F.coalesce(f"ecommerce.{field}", F.lit(0.0))).otherwise(0.0))


def _cube(rows: DataFrame, *sums: Column) -> DataFrame:
    totals = [F.grouping(c).cast("boolean").alias(f"all_{c}") for c in LEVELS]
    return rows.cube(*LEVELS).agg(*totals, *sums).where(F.col("rows") > 0)


def revenue_subtotals(kept: DataFrame) -> DataFrame:
    """One row for each of the eight ways to sum over month, platform and currency.

    ``kept`` are the deduplicated commerce rows.  They are summed once at the
    finest level and the subtotals come from these sums.  Buyers are counted
    from their distinct combinations, once at every level.
    """
    rows = kept.withColumn("currency", F.col("_currency"))
    finest = rows.groupBy(*LEVELS).agg(
        F.count_if(F.col("event_name") == "purchase").alias("orders"),
        F.count_if(F.col("event_name") == "refund").alias("refund_events"),
        _amount("purchase", "purchase_revenue").alias("gross_local"), _amount("refund", "refund_value").alias("refund_local"),
        _amount("purchase", "purchase_revenue_in_usd").alias("gross_usd"),
        _amount("refund", "refund_value_in_usd").alias("refund_usd"))
    sums = _cube(finest, F.count(F.lit(1)).alias("rows"), *[F.sum(c).alias(c) for c in _SUMS])
    buyers = rows.where("event_name = 'purchase' AND analytics_user_key IS NOT NULL").select(
        *LEVELS, "analytics_user_key").distinct()
    levels = [[*chosen, "analytics_user_key"] for n in range(len(LEVELS) + 1) for chosen in combinations(LEVELS, n)]
    per_buyer = buyers.groupingSets(levels, *LEVELS, "analytics_user_key").agg(
        *[F.grouping(c).cast("boolean").alias(f"all_{c}") for c in LEVELS])
    counts = per_buyer.groupBy(*LEVELS, *[f"all_{c}" for c in LEVELS]).agg(F.count(F.lit(1)).alias("purchasers"))

    same = [sums[c].eqNullSafe(counts[c]) for c in (*LEVELS, *[f"all_{c}" for c in LEVELS])]
    one_currency = ~sums["all_currency"]

    def local(value: Column) -> Column:
        return F.when(one_currency, value)

    return sums.join(counts, same, "left").select(
        *[sums[c] for c in LEVELS], sums["all_month"].alias("all_months"), sums["all_platform"].alias("all_platforms"),
        sums["all_currency"].alias("all_currencies"), "orders", "refund_events", F.coalesce("purchasers", F.lit(0)).alias("purchasers"),
        local(F.col("gross_local")).alias("gross_revenue_local"), local(F.col("refund_local")).alias("refund_revenue_local"),
        local(F.col("gross_local") - F.col("refund_local")).alias("net_revenue_local"),
        F.col("gross_usd").alias("gross_revenue_usd"), F.col("refund_usd").alias("refund_revenue_usd"),
        (F.col("gross_usd") - F.col("refund_usd")).alias("net_revenue_usd"))
