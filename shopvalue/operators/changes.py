"""Monthly KPIs in long form, calendar comparisons and the reporting month.

The previous month and the same month a year earlier are found with range
frames over a month index (year * 12 + month), so a missing month gives NULL
instead of falling back to an earlier one.  Changes are only stated when
both months are complete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopvalue.functions.numeric import ratio
from shopvalue.operators.monthly import MONTHLY_METRIC_COLUMNS
from shopvalue.operators.quality import pick, report_basis, table_basis

# Catalogue names of basis-dependent metrics that are abbreviations of the
# monthly column stem.
METRIC_COLUMN_STEMS = {"aov": "average_order_value", "net_aov": "net_average_order_value"}

_CALENDAR = ("month", "observed_start_date", "observed_end_date", "observed_event_days",
             "is_complete_month")

METRIC_LONG_COLUMNS = _CALENDAR + (
    "metric_basis", "currency", "display_order", "metric_group", "metric_name", "metric_label",
    "metric_unit", "metric_value",
)


def metric_long(monthly: DataFrame, catalog: DataFrame, quality: DataFrame) -> DataFrame:
    """One row per month and catalogued metric, on the table basis."""
    value_columns = [c for c in monthly.columns if c not in _CALENDAR]
    long = monthly.unpivot(
        list(_CALENDAR),
        [F.col(c).cast("double").alias(c) for c in value_columns],
        "source_column", "metric_value",
    )
    basis = table_basis(quality)
    stem = F.coalesce(
        F.element_at(F.create_map(*[F.lit(x) for kv in METRIC_COLUMN_STEMS.items() for x in kv]),
                     F.col("metric_name")),
        F.col("metric_name"))
    metrics = (catalog.crossJoin(F.broadcast(basis))
               .withColumn("source_column",
                           F.when(F.col("basis_dependent"),
                                  F.concat(stem, F.lit("_"), F.col("metric_basis")))
                            .otherwise(F.col("metric_name"))))
    joined = long.join(F.broadcast(metrics), "source_column")
    return joined.select(
        *_CALENDAR, "metric_basis", "currency",
        F.col("display_order").cast("bigint").alias("display_order"),
        "metric_group", "metric_name", "metric_label", "metric_unit", "metric_value",
    )


def _month_index(month: Column) -> Column:
    return F.year(month) * 12 + F.month(month)


def monthly_metric_changes(long: DataFrame) -> DataFrame:
    """Month-over-month and year-over-year changes between complete months."""
    base = long.withColumn("_mi", _month_index(F.col("month")))
    by_metric = Window.partitionBy("metric_name").orderBy("_mi")
    prev_m = by_metric.rangeBetween(-1, -1)
    prev_y = by_metric.rangeBetween(-12, -12)
    with_prev = (base
                 .withColumn("previous_month_value", F.max("metric_value").over(prev_m))
                 .withColumn("previous_month_is_complete", F.max("is_complete_month").over(prev_m))
                 .withColumn("previous_year_value", F.max("metric_value").over(prev_y))
                 .withColumn("previous_year_is_complete", F.max("is_complete_month").over(prev_y)))

    def change(prev: str, complete: str) -> tuple[Column, Column]:
        both = F.col("is_complete_month") & F.coalesce(F.col(complete), F.lit(False))
        absolute = F.when(both, F.col("metric_value") - F.col(prev))
        pct = F.when(both, ratio(F.col("metric_value") - F.col(prev), F.abs(F.col(prev))))
        return absolute, pct

    mom_abs, mom_pct = change("previous_month_value", "previous_month_is_complete")
    yoy_abs, yoy_pct = change("previous_year_value", "previous_year_is_complete")
    return with_prev.select(
        *METRIC_LONG_COLUMNS,
        "previous_month_value", "previous_month_is_complete",
        "previous_year_value", "previous_year_is_complete",
        mom_abs.alias("mom_absolute_change"), mom_pct.alias("mom_change_pct"),
        yoy_abs.alias("yoy_absolute_change"), yoy_pct.alias("yoy_change_pct"),
    )


def reporting_month(traffic: DataFrame) -> DataFrame:
    """Latest complete month, else the latest month; no row without months."""
    row = traffic.agg(
        F.max("month").alias("latest_available_month"),
        F.max(F.when(F.col("is_complete_month"), F.col("month"))).alias("_latest_complete"),
    )
    return row.where(F.col("latest_available_month").isNotNull()).select(
        F.coalesce("_latest_complete", "latest_available_month").alias("reporting_month"),
        "latest_available_month",
        F.col("_latest_complete").isNotNull().alias("has_complete_month"),
    )


def monthly_series(monthly: DataFrame, quality: DataFrame) -> DataFrame:
    """Chart series on the report basis: complete months, or every month when none is."""
    basis = report_basis(quality).select("report_basis")
    any_complete = monthly.agg(F.bool_or("is_complete_month").alias("_any_complete"))
    b = F.col("report_basis")
    rows = (monthly.crossJoin(F.broadcast(basis)).crossJoin(F.broadcast(any_complete))
            .where(F.col("is_complete_month") | ~F.coalesce(F.col("_any_complete"), F.lit(False))))
    return rows.select(
        "month",
        pick(b, "net_revenue_local", "net_revenue_usd").alias("net_revenue"),
        pick(b, "ecommerce_arpu_local", "ecommerce_arpu_usd").alias("ecommerce_arpu"),
        pick(b, "ecommerce_arppu_local", "ecommerce_arppu_usd").alias("ecommerce_arppu"),
        pick(b, "average_order_value_local", "average_order_value_usd").alias("average_order_value"),
        pick(b, "revenue_per_session_local", "revenue_per_session_usd").alias("revenue_per_session"),
        (F.col("purchase_session_rate") * 100).alias("purchase_session_rate_pct"),
        (F.col("repeat_purchaser_rate") * 100).alias("repeat_purchaser_rate_pct"),
    )


__all__ = ["metric_long", "monthly_metric_changes", "reporting_month", "monthly_series",
           "MONTHLY_METRIC_COLUMNS"]
