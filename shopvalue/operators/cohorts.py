"""First-purchase-month cohorts: their totals, and their value and return
curve at equal age."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopvalue.functions.numeric import ratio
from shopvalue.operators.quality import pick, report_basis, table_basis

MEDIAN_ACCURACY = 10000


def cohort_summary(customers: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """One row per first purchase month, with a sketch-based median per cohort."""
    grouped = customers.groupBy(F.col("first_purchase_month").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("cohort_size"),
        F.sum("order_count").cast("bigint").alias("orders"),
        F.count_if(F.col("repeat_customer")).alias("repeat_customers"),
        F.avg("observed_days_since_first_purchase").alias("average_observation_days"),
        F.sum("gross_revenue_local").alias("gross_revenue_local"),
        F.sum("refund_revenue_local").alias("refund_revenue_local"),
        F.sum("net_revenue_local").alias("net_revenue_local"),
        F.avg("net_revenue_local").alias("average_ltv_local"),
        F.percentile_approx("net_revenue_local", 0.5, accuracy).alias("median_ltv_local"),
        F.sum("gross_revenue_usd").alias("gross_revenue_usd"),
        F.sum("refund_revenue_usd").alias("refund_revenue_usd"),
        F.sum("net_revenue_usd").alias("net_revenue_usd"),
        F.avg("net_revenue_usd").alias("average_ltv_usd"),
        F.percentile_approx("net_revenue_usd", 0.5, accuracy).alias("median_ltv_usd"),
    )
    return grouped.select(
        "*",
        ratio("orders", "cohort_size").alias("orders_per_customer"),
        ratio("repeat_customers", "cohort_size").alias("repeat_customer_rate"),
        ratio("gross_revenue_local", "orders").alias("average_order_value_local"),
        ratio("gross_revenue_usd", "orders").alias("average_order_value_usd"),
        ratio("refund_revenue_local", "gross_revenue_local").alias("refund_share_local"),
        ratio("refund_revenue_usd", "gross_revenue_usd").alias("refund_share_usd"),
    )


def cohort_series(cohorts: DataFrame, quality: DataFrame) -> DataFrame:
    """Cohort chart rows on the report basis, labelled yyyy-MM."""
    basis = report_basis(quality).select("report_basis")
    b = F.col("report_basis")
    return (cohorts.crossJoin(F.broadcast(basis)).select(
        "cohort_month",
        F.date_format("cohort_month", "yyyy-MM").alias("label"),
        "cohort_size",
        pick(b, "average_ltv_local", "average_ltv_usd").alias("average_ltv"),
        pick(b, "median_ltv_local", "median_ltv_usd").alias("median_ltv"),
    ))


def _month_index(month: Column) -> Column:
    return F.year(month) * 12 + F.month(month)


def cohort_retention_curve(transactions: DataFrame) -> DataFrame:
    """Each first-purchase cohort at equal age: one row per cohort and month
    since the first purchase, from 0 up to the latest month of the base.

    Customers are identified users with a dated purchase, and only dated
    rows count.  ``active_customers`` ordered in that month of age;
    ``returned_customers`` have, by that age, ordered in a calendar month
    after their first.  The cumulative value adds every dated purchase and
    refund of the cohort; a refund dated before the first purchase counts
    at age 0, so the last age carries each customer's whole observed value.

    The plan is one line with no self-join, so the base is computed once.
    Events are combined map-side to one row per (user, month), so a user
    with a huge share of rows is a handful of rows before the window over
    the user's months.  Each such row adds its activity, and a customer's
    first month also its return age, to one (cohort, age) aggregation,
    whose size is bounded by the calendar.  The age grid of a cohort is
    filled from a map of at most one entry per month.
    """
    bought = F.col("orders") > 0
    month = F.col("month")
    cohort = F.col("cohort_month")
    per_month = (transactions.where(F.col("event_date").isNotNull())
                 .groupBy("user_id", F.trunc("event_date", "MM").alias("month")).agg(
                     F.sum("purchase_event").alias("orders"),
                     F.sum("net_revenue_local").alias("net_revenue_local"),
                     F.sum("net_revenue_usd").alias("net_revenue_usd")))
    # Rows of unidentified users have no cohort; they only carry their month
    # towards the latest month of the base.
    user = Window.partitionBy("user_id")
    located = (per_month
               .withColumn("cohort_month", F.when(F.col("user_id").isNotNull(),
                                                  F.min(F.when(bought, month)).over(user)))
               .withColumn("return_month",
                           F.min(F.when(bought & (month > cohort), month)).over(user)))
    first_row = month == cohort
    activity = F.struct(
        F.greatest(_month_index(month) - _month_index(cohort), F.lit(0)).alias("age"),
        bought.cast("bigint").alias("active"),
        F.col("net_revenue_local").alias("net_local"), F.col("net_revenue_usd").alias("net_usd"),
        first_row.cast("bigint").alias("size"), F.lit(0).cast("bigint").alias("returned"))
    came_back = F.struct(
        F.when(first_row, _month_index(F.col("return_month")) - _month_index(cohort)).alias("age"),
        F.lit(0).cast("bigint").alias("active"),
        F.lit(0.0).alias("net_local"), F.lit(0.0).alias("net_usd"),
        F.lit(0).cast("bigint").alias("size"), F.lit(1).cast("bigint").alias("returned"))
    contributions = located.select(
        "cohort_month", "month",
        F.explode(F.filter(F.array(activity, came_back), lambda c: c["age"].isNotNull())).alias("c"))
    facts = contributions.groupBy("cohort_month", F.col("c.age").alias("age")).agg(
        F.sum("c.active").alias("active"), F.sum("c.net_local").alias("net_local"),
        F.sum("c.net_usd").alias("net_usd"), F.sum("c.size").alias("size"),
        F.sum("c.returned").alias("returned"), F.max("month").alias("_last_month"))
    # One row per (cohort, age) at most: small enough for one task.
    facts = facts.withColumn("_latest", F.max("_last_month").over(Window.partitionBy()))
    per_cohort = facts.where(cohort.isNotNull()).groupBy("cohort_month", "_latest").agg(
        F.sum("size").alias("cohort_customers"),
        F.map_from_entries(F.collect_list(F.struct(
            "age", F.struct("active", "net_local", "net_usd", "returned")))).alias("_by_age"))
    ages = F.sequence(F.lit(0), _month_index(F.col("_latest")) - _month_index(cohort))
    curve = per_cohort.select(
        "cohort_month", "_latest", "cohort_customers",
        F.explode(F.transform(ages, lambda a: F.struct(
            a.alias("age"), F.element_at(F.col("_by_age"), a).alias("f")))).alias("g"))
    curve = curve.select(
        "cohort_month", "_latest", "cohort_customers", F.col("g.age").alias("age"),
        F.coalesce(F.col("g.f.active"), F.lit(0)).alias("active_customers"),
        F.coalesce(F.col("g.f.net_local"), F.lit(0.0)).alias("net_revenue_local"),
        F.coalesce(F.col("g.f.net_usd"), F.lit(0.0)).alias("net_revenue_usd"),
        F.coalesce(F.col("g.f.returned"), F.lit(0)).alias("_returned"))
    so_far = (Window.partitionBy("cohort_month").orderBy("age")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    curve = (curve
             .withColumn("returned_customers", F.sum("_returned").over(so_far))
             .withColumn("cumulative_net_revenue_local", F.sum("net_revenue_local").over(so_far))
             .withColumn("cumulative_net_revenue_usd", F.sum("net_revenue_usd").over(so_far)))
    return curve.select(
        "cohort_month",
        F.col("age").cast("int").alias("months_since_first_purchase"),
        F.add_months("cohort_month", F.col("age")).alias("calendar_month"),
        F.col("cohort_customers").cast("bigint").alias("cohort_customers"),
        F.col("active_customers").cast("bigint").alias("active_customers"),
        ratio("active_customers", "cohort_customers").alias("active_customer_rate"),
        F.col("returned_customers").cast("bigint").alias("returned_customers"),
        ratio("returned_customers", "cohort_customers").alias("return_rate"),
        "net_revenue_local", "net_revenue_usd",
        "cumulative_net_revenue_local", "cumulative_net_revenue_usd",
        ratio("cumulative_net_revenue_local", "cohort_customers").alias("cumulative_value_per_customer_local"),
        ratio("cumulative_net_revenue_usd", "cohort_customers").alias("cumulative_value_per_customer_usd"),
        (F.add_months("cohort_month", F.col("age")) == F.col("_latest")).alias("is_latest_month"),
    )


# Months since the first purchase shown in the cohort matrix.
MATRIX_AGES = (0, 1, 2, 3, 6, 12)


def cohort_ltv_matrix(curve: DataFrame, quality: DataFrame) -> DataFrame:
    """One row per cohort: cumulative value per customer and return rate at
    fixed ages, on the table's money basis.

    A value is shown only when the calendar month at that age has fully
    passed (it is before the latest month of the base), so every number in
    a column covers the same length of customer life.  Built from the
    curve by conditional aggregation over at most one row per cohort and
    month, with the one-row basis broadcast.
    """
    basis = table_basis(quality)
    b = F.col("metric_basis")
    age = F.col("months_since_first_purchase")
    observed = ~F.col("is_latest_month")
    valued = curve.crossJoin(F.broadcast(basis)).withColumn(
        "_value", pick(b, "cumulative_value_per_customer_local", "cumulative_value_per_customer_usd"))
    grouped = valued.groupBy("cohort_month", "cohort_customers", "metric_basis", "currency").agg(
        F.max(F.when(observed, age)).alias("observed_months"),
        *[F.max(F.when((age == a) & observed, F.col("_value"))).alias(f"ltv_m{a}") for a in MATRIX_AGES],
        *[F.max(F.when((age == a) & observed, F.col("return_rate"))).alias(f"return_rate_m{a}")
          for a in MATRIX_AGES if a > 0],
    )
    return grouped.select(
        "cohort_month", "cohort_customers", "metric_basis", "currency",
        F.col("observed_months").cast("int").alias("observed_months"),
        *[f"ltv_m{a}" for a in MATRIX_AGES], *[f"return_rate_m{a}" for a in MATRIX_AGES if a > 0])
