"""Observed value per identified customer and its one-row summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopvalue.functions.numeric import ratio

QUANTILES = (0.5, 0.75, 0.9, 0.95)
QUANTILE_NAMES = ("median", "p75", "p90", "p95")
# Relative rank error of the quantile sketch is 1 / accuracy.
QUANTILE_ACCURACY = 10000

_MONEY = ("gross_revenue_local", "refund_revenue_local", "net_revenue_local",
          "gross_revenue_usd", "refund_revenue_usd", "net_revenue_usd")


def customer_sums(transactions: DataFrame) -> DataFrame:
    """Per-user dates, counts and sums over the commerce base (purchasers only)."""
    purchase = F.col("event_name") == "purchase"
    return (
        transactions.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min(F.when(purchase, F.col("event_date"))).alias("first_purchase_date"),
            F.max(F.when(purchase, F.col("event_date"))).alias("last_purchase_date"),
            F.sum("purchase_event").alias("order_count"),
            F.sum("refund_event").alias("refund_event_count"),
            *[F.sum(c).alias(c) for c in _MONEY],
        )
        .where(F.col("order_count") > 0)
    )


def finish_customer_summary(sums: DataFrame, end: DataFrame) -> DataFrame:
    """Add recency and order values, measured to the one-row analysis end date."""
    joined = sums.crossJoin(F.broadcast(end))
    return joined.select(
        "user_id", "first_purchase_date", "last_purchase_date",
        F.trunc("first_purchase_date", "MM").alias("first_purchase_month"),
        "order_count", "refund_event_count",
        (F.col("order_count") >= 2).alias("repeat_customer"),
        F.datediff("last_purchase_date", "first_purchase_date").cast("bigint").alias("purchase_span_days"),
        F.datediff("analysis_end_date", "first_purchase_date").cast("bigint")
         .alias("observed_days_since_first_purchase"),
        F.datediff("analysis_end_date", "last_purchase_date").cast("bigint").alias("days_since_last_purchase"),
        "gross_revenue_local", "refund_revenue_local", "net_revenue_local",
        ratio("gross_revenue_local", "order_count").alias("average_order_value_local"),
        "gross_revenue_usd", "refund_revenue_usd", "net_revenue_usd",
        ratio("gross_revenue_usd", "order_count").alias("average_order_value_usd"),
        "analysis_end_date",
    )


def customer_summary(transactions: DataFrame) -> DataFrame:
    """One row per ``user_id`` with at least one purchase.

    One shuffle on ``user_id`` with partial aggregation, so a user holding a
    large share of rows is combined map-side first.  The analysis end date
    (latest commerce event of anyone) is a one-row global maximum joined by
    broadcast.
    """
    end = transactions.agg(F.max("event_date").alias("analysis_end_date"))
    return finish_customer_summary(customer_sums(transactions), end)


def _summary_totals(customers: DataFrame) -> list:
    return [
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("order_count"), F.lit(0)).cast("bigint").alias("orders"),
        F.count_if(F.col("repeat_customer")).alias("repeat_customers"),
        F.count_if((F.col("net_revenue_local") < 0) | (F.col("net_revenue_usd") < 0))
         .alias("negative_ltv_customers"),
        F.min("first_purchase_date").alias("first_purchase_date"),
        F.max("analysis_end_date").alias("analysis_end_date"),
        *[F.sum(c).alias(c) for c in _MONEY],
        F.avg("net_revenue_local").alias("average_ltv_local"),
        F.avg("net_revenue_usd").alias("average_ltv_usd"),
    ]


OVERALL_SUMMARY_COLUMNS = (
    "customers", "orders", "repeat_customers", "negative_ltv_customers", "first_purchase_date",
    "analysis_end_date", "gross_revenue_local", "refund_revenue_local", "net_revenue_local",
    "average_ltv_local", "median_ltv_local", "p75_ltv_local", "p90_ltv_local", "p95_ltv_local",
    "gross_revenue_usd", "refund_revenue_usd", "net_revenue_usd", "average_ltv_usd",
    "median_ltv_usd", "p75_ltv_usd", "p90_ltv_usd", "p95_ltv_usd", "repeat_customer_rate",
    "orders_per_customer", "average_order_value_local", "average_order_value_usd",
    "refund_share_local", "refund_share_usd",
)


def _finish_summary(row: DataFrame) -> DataFrame:
    return row.select(
        *[c for c in OVERALL_SUMMARY_COLUMNS[:22]],
        ratio("repeat_customers", "customers").alias("repeat_customer_rate"),
        ratio("orders", "customers").alias("orders_per_customer"),
        ratio("gross_revenue_local", "orders").alias("average_order_value_local"),
        ratio("gross_revenue_usd", "orders").alias("average_order_value_usd"),
        ratio("refund_revenue_local", "gross_revenue_local").alias("refund_share_local"),
        ratio("refund_revenue_usd", "gross_revenue_usd").alias("refund_share_usd"),
    )


def overall_summary(customers: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One-row summary with sketch-based quantiles (mergeable, bounded memory)."""
    quantiles = list(QUANTILES)
    row = customers.agg(
        *_summary_totals(customers),
        F.percentile_approx("net_revenue_local", quantiles, accuracy).alias("_q_local"),
        F.percentile_approx("net_revenue_usd", quantiles, accuracy).alias("_q_usd"),
    )
    for i, name in enumerate(QUANTILE_NAMES):
        row = (row.withColumn(f"{name}_ltv_local", F.get(F.col("_q_local"), F.lit(i)))
                  .withColumn(f"{name}_ltv_usd", F.get(F.col("_q_usd"), F.lit(i))))
    return _finish_summary(row)


def overall_summary_exact(customers: DataFrame) -> DataFrame:
    """One-row summary with exact quantiles from a distributed global ranking.

    The value at ascending rank ``ceil(q * customers)`` is picked from a
    range-partitioned sort, so no task holds all customer values.
    """
    from shopvalue.operators.ranking import exact_quantiles

    totals = customers.agg(*_summary_totals(customers))
    percents = [int(round(q * 100)) for q in QUANTILES]
    q_local = exact_quantiles(customers, "net_revenue_local", percents, "_pct", "_v")
    q_usd = exact_quantiles(customers, "net_revenue_usd", percents, "_pct", "_v")
    pivot_local = q_local.agg(*[F.max(F.when(F.col("_pct") == p, F.col("_v"))).alias(f"{n}_ltv_local")
                                for p, n in zip(percents, QUANTILE_NAMES)])
    pivot_usd = q_usd.agg(*[F.max(F.when(F.col("_pct") == p, F.col("_v"))).alias(f"{n}_ltv_usd")
                            for p, n in zip(percents, QUANTILE_NAMES)])
    return _finish_summary(totals.crossJoin(pivot_local).crossJoin(pivot_usd))
