"""Report rows: headline cards, reporting-month cards, the change table,
short findings and the quality card.  All are small frames derived from the
one-row and per-month tables; none is collected inside the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopvalue.functions.display import format_change, format_percent_change, format_value
from shopvalue.functions.numeric import zero_if_missing
from shopvalue.operators.quality import pick, report_basis


def _cards(row: DataFrame, cards: list[tuple[str, str, Column]], keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per card from a one-row frame: (display_order, code, unit, value)."""
    structs = [F.struct(F.lit(i + 1).cast("bigint").alias("display_order"), F.lit(code).alias("code"),
                        F.lit(unit).alias("unit"), zero_if_missing(value).alias("value"))
               for i, (code, unit, value) in enumerate(cards)]
    return row.select(*keep, F.inline(F.array(*structs)))


def report_headline(summary: DataFrame, quality: DataFrame) -> DataFrame:
    """Eight value cards on the report basis."""
    b = F.col("report_basis")
    row = summary.crossJoin(F.broadcast(report_basis(quality)))
    cards = [
        ("customers", "count", F.col("customers")),
        ("orders", "count", F.col("orders")),
        ("average_ltv", "currency", pick(b, "average_ltv_local", "average_ltv_usd")),
        ("median_ltv", "currency", pick(b, "median_ltv_local", "median_ltv_usd")),
        ("net_revenue", "currency", pick(b, "net_revenue_local", "net_revenue_usd")),
        ("repeat_customer_rate", "ratio", F.col("repeat_customer_rate")),
        ("orders_per_customer", "number", F.col("orders_per_customer")),
        ("refund_share", "ratio", pick(b, "refund_share_local", "refund_share_usd")),
    ]
    out = _cards(row, cards, ("report_currency",))
    return out.select("display_order", "code", "unit", "value",
                      format_value(F.col("value"), F.col("unit"), F.col("report_currency")).alias("display"))


def report_month(monthly: DataFrame, chosen: DataFrame, quality: DataFrame) -> DataFrame:
    """Nine KPI cards for the reporting month on the report basis."""
    b = F.col("report_basis")
    row = (monthly.join(F.broadcast(chosen.select(F.col("reporting_month").alias("month"))), "month")
           .crossJoin(F.broadcast(report_basis(quality))))
    cards = [
        ("active_users", "count", F.col("active_users")),
        ("purchasers", "count", F.col("purchasers")),
        ("orders", "count", F.col("orders")),
        ("average_order_value", "currency", pick(b, "average_order_value_local", "average_order_value_usd")),
        ("ecommerce_arpu", "currency", pick(b, "ecommerce_arpu_local", "ecommerce_arpu_usd")),
        ("ecommerce_arppu", "currency", pick(b, "ecommerce_arppu_local", "ecommerce_arppu_usd")),
        ("revenue_per_session", "currency", pick(b, "revenue_per_session_local", "revenue_per_session_usd")),
        ("purchase_session_rate", "ratio", F.col("purchase_session_rate")),
        ("repeat_purchaser_rate", "ratio", F.col("repeat_purchaser_rate")),
    ]
    out = _cards(row, cards, ("month", "report_currency"))
    return out.select("month", "display_order", "code", "unit", "value",
                      format_value(F.col("value"), F.col("unit"), F.col("report_currency")).alias("display"))


def report_changes(changes: DataFrame, chosen: DataFrame, quality: DataFrame) -> DataFrame:
    """The reporting month's metrics with formatted value and changes."""
    rows = (changes.join(F.broadcast(chosen.select(F.col("reporting_month").alias("month"))), "month")
            .crossJoin(F.broadcast(report_basis(quality))))
    unit, cur = F.col("metric_unit"), F.col("report_currency")
    return rows.select(
        "display_order", "metric_name", "metric_label",
        format_value(F.col("metric_value"), unit, cur).alias("value_display"),
        format_change(F.col("mom_absolute_change"), unit, cur).alias("mom_change_display"),
        format_percent_change(F.col("mom_change_pct")).alias("mom_pct_display"),
        format_change(F.col("yoy_absolute_change"), unit, cur).alias("yoy_change_display"),
        format_percent_change(F.col("yoy_change_pct")).alias("yoy_pct_display"),
    )


CONCENTRATION_RATIO = 1.5
COVERAGE_WARNING = 0.70


def insights(summary: DataFrame, quality: DataFrame, deciles: DataFrame) -> DataFrame:
    """Five findings and two conditional warnings, each with an English sentence."""
    b = F.col("report_basis")
    basis = report_basis(quality)
    top = (deciles.crossJoin(F.broadcast(basis))
           .agg(F.max(F.when(F.col("ltv_decile") == 1,
                             pick(b, "positive_revenue_share_local", "positive_revenue_share_usd")))
                .alias("_top_share")))
    row = (summary.crossJoin(F.broadcast(basis))
           .crossJoin(F.broadcast(quality.select("user_id_coverage_rate")))
           .crossJoin(F.broadcast(top)))
    z = zero_if_missing
    customers = z(F.col("customers"))
    opc = z(F.col("orders_per_customer"))
    mean = z(pick(b, "average_ltv_local", "average_ltv_usd"))
    median = z(pick(b, "median_ltv_local", "median_ltv_usd"))
    repeat = z(F.col("repeat_customer_rate"))
    top_share = z(F.col("_top_share"))
    refund = z(pick(b, "refund_share_local", "refund_share_usd"))
    coverage = z(F.col("user_id_coverage_rate"))
    cur = F.col("report_currency")
    none = F.lit(None).cast("double")

    def item(order: int, code: str, value: Column, second: Column, text: Column, show: Column) -> Column:
        return F.struct(F.lit(order).cast("bigint").alias("display_order"), F.lit(code).alias("code"),
                        value.alias("value"), second.alias("second_value"), text.alias("text"),
                        show.alias("_show"))

    ratio_of = F.try_divide(mean, median)
    items = [
        item(1, "size", customers, opc,
             F.format_string("%s identified customers placed %s orders each on average.",
                             F.format_number(customers, 0), F.format_number(opc, 2)), F.lit(True)),
        item(2, "mean_median", mean, median,
             F.format_string("Mean customer value is %s %s against a median of %s %s.",
                             cur, F.format_number(mean, 2), cur, F.format_number(median, 2)), F.lit(True)),
        item(3, "repeat", repeat, none,
             F.format_string("%s%% of customers ordered more than once.", F.format_number(repeat * 100, 1)),
             F.lit(True)),
        item(4, "top_decile", top_share, none,
             F.format_string("The top value decile holds %s%% of positive net revenue.",
                             F.format_number(top_share * 100, 1)), F.lit(True)),
        item(5, "refunds", refund, coverage,
             F.format_string("Refunds take %s%% of gross revenue; %s%% of purchases carry a user id.",
                             F.format_number(refund * 100, 1), F.format_number(coverage * 100, 1)),
             F.lit(True)),
        item(6, "concentrated", ratio_of, none,
             F.format_string("Mean value is %s times the median: revenue is concentrated in few customers.",
                             F.format_number(ratio_of, 2)),
             (median > 0) & (ratio_of >= CONCENTRATION_RATIO)),
        item(7, "identified_only", coverage, none,
             F.format_string("Only %s%% of purchases carry a user id: values describe identified buyers only.",
                             F.format_number(coverage * 100, 1)),
             coverage < COVERAGE_WARNING),
    ]
    return (row.select(F.inline(F.array(*items))).where(F.col("_show")).drop("_show"))


def quality_report(quality: DataFrame) -> DataFrame:
    """Seven-line quality card."""
    def line(order: int, code: str, value: Column, display: Column) -> Column:
        return F.struct(F.lit(order).cast("bigint").alias("display_order"), F.lit(code).alias("code"),
                        value.cast("double").alias("value"), display.alias("display"))

    def date_text(c: str) -> Column:
        return F.coalesce(F.date_format(F.col(c), "yyyy-MM-dd"), F.lit("-"))

    def count(c: str) -> Column:
        return line_value(c), F.format_number(F.coalesce(F.col(c), F.lit(0)).cast("double"), 0)

    def line_value(c: str) -> Column:
        return F.coalesce(F.col(c).cast("double"), F.lit(0.0))

    def rate(c: str) -> tuple[Column, Column]:
        v = zero_if_missing(F.col(c))
        return v, F.concat(F.format_number(v * 100, 1), F.lit("%"))

    none = F.lit(None).cast("double")
    lines = [
        line(1, "data_start_date", none, date_text("data_start_date")),
        line(2, "data_end_date", none, date_text("data_end_date")),
        line(3, "purchase_events", *count("purchase_events")),
        line(4, "refund_events", *count("refund_events")),
        line(5, "user_id_coverage_rate", *rate("user_id_coverage_rate")),
        line(6, "transaction_id_coverage_rate", *rate("transaction_id_coverage_rate")),
        line(7, "revenue_coverage_rate", *rate("revenue_coverage_rate")),
    ]
    return quality.select(F.inline(F.array(*lines)))
