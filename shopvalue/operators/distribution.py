"""Value deciles, percentile groups, the concentration curve and top customers.

Customers are ranked by the net revenue of the table basis, highest first,
``user_id`` ascending on ties; bucket 1 holds the highest values.  The rank
comes from ``ranking.global_rank``; the buckets are pure arithmetic on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopvalue.functions.numeric import ratio, zero_if_missing
from shopvalue.operators.quality import pick, report_basis, table_basis
from shopvalue.operators.ranking import bucket_of, global_rank

TOP_CUSTOMERS = 100


def _with_basis_value(customers: DataFrame, quality: DataFrame) -> DataFrame:
    basis = table_basis(quality).select("metric_basis")
    return (customers.crossJoin(F.broadcast(basis))
            .withColumn("_basis_value", pick(F.col("metric_basis"), "net_revenue_local",
                                             "net_revenue_usd")))


def ranked_customers(customers: DataFrame, quality: DataFrame) -> DataFrame:
    """Customers with ``value_rank``, ``ltv_decile`` and ``ltv_percentile``."""
    valued = _with_basis_value(customers, quality)
    ranked = global_rank(valued, [F.col("_basis_value").desc_nulls_last(), F.col("user_id").asc()],
                         "value_rank", "_customers")
    return (ranked
            .withColumn("ltv_decile", bucket_of(F.col("value_rank"), F.col("_customers"), 10))
            .withColumn("ltv_percentile", bucket_of(F.col("value_rank"), F.col("_customers"), 100))
            .drop("_customers", "_basis_value", "metric_basis"))


def ntile_ranking(ranked: DataFrame) -> DataFrame:
    return ranked.select("user_id", "value_rank", "ltv_decile", "ltv_percentile")


def _shares(grouped: DataFrame, bucket: str, with_customer_share: bool) -> DataFrame:
    # The grouped frame has at most 100 rows, so these windows are tiny.
    total = Window.partitionBy()
    running = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = grouped
    if with_customer_share:
        out = (out.withColumn("customer_share", ratio(F.col("customers"), F.sum("customers").over(total)))
                  .withColumn("positive_revenue_share_local",
                              ratio(F.col("positive_net_revenue_local"),
                                    F.sum("positive_net_revenue_local").over(total)))
                  .withColumn("positive_revenue_share_usd",
                              ratio(F.col("positive_net_revenue_usd"),
                                    F.sum("positive_net_revenue_usd").over(total))))
    return (out
            .withColumn("cumulative_customer_share",
                        ratio(F.sum("customers").over(running), F.sum("customers").over(total)))
            .withColumn("cumulative_positive_revenue_share_local",
                        ratio(F.sum("positive_net_revenue_local").over(running),
                              F.sum("positive_net_revenue_local").over(total)))
            .withColumn("cumulative_positive_revenue_share_usd",
                        ratio(F.sum("positive_net_revenue_usd").over(running),
                              F.sum("positive_net_revenue_usd").over(total))))


def decile_summary(ranked: DataFrame) -> DataFrame:
    """Ten buckets (fewer with fewer customers) with shares and cumulative shares."""
    grouped = ranked.groupBy("ltv_decile").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("order_count").cast("bigint").alias("orders"),
        F.sum("net_revenue_local").alias("net_revenue_local"),
        F.avg("net_revenue_local").alias("average_ltv_local"),
        F.min("net_revenue_local").alias("minimum_ltv_local"),
        F.max("net_revenue_local").alias("maximum_ltv_local"),
        F.sum("net_revenue_usd").alias("net_revenue_usd"),
        F.avg("net_revenue_usd").alias("average_ltv_usd"),
        F.min("net_revenue_usd").alias("minimum_ltv_usd"),
        F.max("net_revenue_usd").alias("maximum_ltv_usd"),
        F.sum(F.greatest(F.col("net_revenue_local"), F.lit(0.0))).alias("positive_net_revenue_local"),
        F.sum(F.greatest(F.col("net_revenue_usd"), F.lit(0.0))).alias("positive_net_revenue_usd"),
        ratio(F.count_if(F.col("repeat_customer")), F.count(F.lit(1))).alias("repeat_customer_rate"),
    )
    return _shares(grouped, "ltv_decile", True)


def percentile_distribution(ranked: DataFrame) -> DataFrame:
    """100 buckets with cumulative customer and positive revenue shares."""
    grouped = ranked.groupBy("ltv_percentile").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.greatest(F.col("net_revenue_local"), F.lit(0.0))).alias("positive_net_revenue_local"),
        F.sum(F.greatest(F.col("net_revenue_usd"), F.lit(0.0))).alias("positive_net_revenue_usd"),
        F.avg("net_revenue_local").alias("average_ltv_local"),
        F.avg("net_revenue_usd").alias("average_ltv_usd"),
    )
    return _shares(grouped, "ltv_percentile", False)


def top_customers(customers: DataFrame, quality: DataFrame, n: int = TOP_CUSTOMERS) -> DataFrame:
    """The n highest-value customers (a top-k report: the limit is the feature).

    Every task keeps its own n best, so no full sort is needed; the window
    then numbers n rows.
    """
    order = [F.col("_basis_value").desc_nulls_last(), F.col("user_id").asc()]
    best = _with_basis_value(customers, quality).orderBy(*order).limit(n)
    return (best.withColumn("value_rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
            .select("value_rank", "user_id", "order_count", "refund_event_count",
                    "net_revenue_local", "net_revenue_usd", "first_purchase_date",
                    "last_purchase_date")
            .orderBy("value_rank"))


def negative_value_customers(customers: DataFrame) -> DataFrame:
    """Customers whose refunds exceed purchases in local money or USD."""
    return (customers.where((F.col("net_revenue_local") < 0) | (F.col("net_revenue_usd") < 0))
            .select("user_id", "order_count", "refund_event_count", "gross_revenue_local",
                    "refund_revenue_local", "net_revenue_local", "gross_revenue_usd",
                    "refund_revenue_usd", "net_revenue_usd"))


def concentration_curve(percentiles: DataFrame, quality: DataFrame) -> DataFrame:
    """Curve points on the report basis, with the origin first."""
    basis = report_basis(quality).select("report_basis")
    points = (percentiles.crossJoin(F.broadcast(basis)).select(
        F.col("ltv_percentile").cast("bigint").alias("point"),
        F.col("cumulative_customer_share").alias("customer_share"),
        F.coalesce(pick(F.col("report_basis"), "cumulative_positive_revenue_share_local",
                        "cumulative_positive_revenue_share_usd"), F.lit(0.0)).alias("revenue_share"),
    ))
    origin = basis.select(F.lit(0).cast("bigint").alias("point"),
                          F.lit(0.0).alias("customer_share"), F.lit(0.0).alias("revenue_share"))
    return origin.unionByName(points)


def decile_series(deciles: DataFrame, quality: DataFrame) -> DataFrame:
    """Decile chart rows on the report basis, labelled D1..D10."""
    basis = report_basis(quality).select("report_basis")
    b = F.col("report_basis")
    return (deciles.crossJoin(F.broadcast(basis)).select(
        F.col("ltv_decile").cast("bigint").alias("ltv_decile"),
        F.concat(F.lit("D"), F.col("ltv_decile").cast("string")).alias("label"),
        "customers", "orders",
        pick(b, "net_revenue_local", "net_revenue_usd").alias("net_revenue"),
        pick(b, "average_ltv_local", "average_ltv_usd").alias("average_ltv"),
        zero_if_missing(pick(b, "positive_revenue_share_local", "positive_revenue_share_usd"))
         .alias("positive_revenue_share"),
        "repeat_customer_rate",
    ))


def approx_customer_quantiles(customers: DataFrame, quality: DataFrame,
                              accuracy: int = 10000) -> DataFrame:
    """Net value at 1%..99% on the table basis from one mergeable sketch."""
    valued = _with_basis_value(customers, quality)
    percents = [p / 100 for p in range(1, 100)]
    sketch = valued.agg(F.percentile_approx("_basis_value", percents, accuracy).alias("_q"))
    return (sketch.where(F.col("_q").isNotNull())
            .select(F.posexplode("_q").alias("_i", "net_value"))
            .select((F.col("_i") + 1).cast("bigint").alias("q_percent"), "net_value"))
