"""Data-quality coverage of the deduplicated commerce base, and the money basis.

The basis decides whether value tables are read in local money or in USD:
local when the purchases carry a single currency and some local value, else
USD.  Reports use a second rule that also falls back to local when no
purchase carries a USD value; the two can disagree, and ``reporting_basis``
shows both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopvalue.functions.numeric import ratio

MAX_LISTED_CURRENCIES = 10


def data_quality(transactions: DataFrame) -> DataFrame:
    """One row of coverage counts, currencies and rates.

    The currency list is built from the distinct currencies, of which only
    the first ten by code point reach the one-row aggregate, so no single
    task ever holds an unbounded set of texts.
    """
    purchase = F.col("event_name") == "purchase"
    counts = transactions.agg(
        F.min("event_date").alias("data_start_date"),
        F.max("event_date").alias("data_end_date"),
        F.count(F.lit(1)).alias("commerce_events"),
        F.count_if(purchase).alias("purchase_events"),
        F.count_if(F.col("event_name") == "refund").alias("refund_events"),
        F.count_if(purchase & F.col("analysis_eligible")).alias("eligible_purchase_events"),
        F.count_if(purchase & ~F.col("analysis_eligible")).alias("purchase_events_missing_user_id"),
        F.count_if(purchase & F.col("transaction_id_missing"))
         .alias("purchase_events_missing_transaction_id"),
        F.count_if(purchase & ~F.col("revenue_value_present")).alias("purchase_events_missing_revenue"),
        F.count_if(purchase & F.col("local_value_present")).alias("purchase_events_with_local_value"),
        F.count_if(purchase & F.col("usd_value_present")).alias("purchase_events_with_usd_value"),
    )
    currencies = (transactions.where(purchase & F.col("currency").isNotNull())
                  .select("currency").distinct())
    currency_count = currencies.agg(F.count(F.lit(1)).alias("distinct_purchase_currencies"))
    first_currencies = (currencies.orderBy("currency").limit(MAX_LISTED_CURRENCIES)
                        .agg(F.sort_array(F.collect_list("currency")).alias("purchase_currencies")))
    row = counts.crossJoin(currency_count).crossJoin(first_currencies)
    return row.select(
        "data_start_date", "data_end_date", "commerce_events", "purchase_events", "refund_events",
        "eligible_purchase_events", "purchase_events_missing_user_id",
        "purchase_events_missing_transaction_id", "purchase_events_missing_revenue",
        "purchase_events_with_local_value", "purchase_events_with_usd_value",
        "distinct_purchase_currencies", "purchase_currencies",
        ratio("eligible_purchase_events", "purchase_events").alias("user_id_coverage_rate"),
        ratio(F.col("purchase_events") - F.col("purchase_events_missing_transaction_id"),
              F.col("purchase_events")).alias("transaction_id_coverage_rate"),
        ratio(F.col("purchase_events") - F.col("purchase_events_missing_revenue"),
              F.col("purchase_events")).alias("revenue_coverage_rate"),
    )


def _first_currency_or_local() -> Column:
    return F.coalesce(F.get(F.col("purchase_currencies"), F.lit(0)), F.lit("LOCAL"))


def table_basis_columns() -> tuple[Column, Column]:
    """Basis and currency label by the table rule, over a data_quality row."""
    local = (F.col("distinct_purchase_currencies") <= 1) & (F.col("purchase_events_with_local_value") > 0)
    basis = F.when(local, F.lit("local")).otherwise(F.lit("usd"))
    label = F.when(local, _first_currency_or_local()).otherwise(F.lit("USD"))
    return basis, label


def report_basis_columns() -> tuple[Column, Column]:
    """Basis and label by the report rule, over a data_quality row."""
    local = (F.col("purchase_events_with_local_value") > 0) & (F.col("distinct_purchase_currencies") <= 1)
    usd = F.col("purchase_events_with_usd_value") > 0
    basis = F.when(local, F.lit("local")).when(usd, F.lit("usd")).otherwise(F.lit("local"))
    label = F.when(~local & usd, F.lit("USD")).otherwise(_first_currency_or_local())
    return basis, label


def table_basis(quality: DataFrame) -> DataFrame:
    """One row: ``metric_basis`` and ``currency`` by the table rule."""
    basis, label = table_basis_columns()
    return quality.select(basis.alias("metric_basis"), label.alias("currency"))


def report_basis(quality: DataFrame) -> DataFrame:
    """One row: ``report_basis`` and ``report_currency`` by the report rule."""
    basis, label = report_basis_columns()
    return quality.select(basis.alias("report_basis"), label.alias("report_currency"))


def reporting_basis(quality: DataFrame) -> DataFrame:
    """Both rules side by side, and whether they disagree."""
    t_basis, t_label = table_basis_columns()
    r_basis, r_label = report_basis_columns()
    return quality.select(
        t_basis.alias("table_basis"), t_label.alias("table_currency"),
        r_basis.alias("report_basis"), r_label.alias("report_currency"),
        (t_basis != r_basis).alias("bases_differ"),
    )


def pick(basis: Column, local: str, usd: str) -> Column:
    """The local or USD column, by a basis column."""
    return F.when(basis == "local", F.col(local)).otherwise(F.col(usd))
