"""The deduplicated commerce base: one row per purchase or refund group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopvalue.functions.params import param_text, wanted_params
from shopvalue.functions.text import clean_id
from shopvalue.operators.dedup import group_columns, group_key_text, keep_survivors
from shopvalue.sources.export import daily_rows

COMMERCE_EVENTS = ("purchase", "refund")
UNKNOWN_USER = "__unknown_user__"

TRANSACTION_BASE_COLUMNS = (
    "user_id", "user_pseudo_id", "event_name", "event_date", "event_timestamp",
    "source_transaction_id", "transaction_event_key", "currency", "analysis_eligible",
    "transaction_id_missing", "purchase_event", "refund_event", "gross_revenue_local",
    "refund_revenue_local", "net_revenue_local", "gross_revenue_usd", "refund_revenue_usd",
    "net_revenue_usd", "local_value_present", "usd_value_present", "revenue_value_present",
)


def commerce_events(events: DataFrame) -> DataFrame:
    """The purchases and refunds of the daily shards as export rows, with the parameters that the jobs read."""
    return daily_rows(events).where(F.col("event_name").isin(*COMMERCE_EVENTS)).withColumn(
        "event_params", wanted_params(("ga_session_id", "session_engaged", "currency")))


def commerce_rows(events: DataFrame, daily_only: bool = True) -> DataFrame:
    """Purchase and refund rows, of daily shards or of all rows, with the cleaned id and currency."""
    return ((daily_rows(events) if daily_only else events)
            .where(F.col("event_name").isin(*COMMERCE_EVENTS))
            .withColumn("_transaction_id", clean_id(F.col("ecommerce.transaction_id")))
            .withColumn("_currency", param_text("currency")))


def keyed_commerce_rows(events: DataFrame, daily_only: bool = True) -> DataFrame:
    """Commerce rows carrying their deduplication group columns."""
    rows = commerce_rows(events, daily_only)
    user = F.coalesce(F.col("user_id"), F.col("user_pseudo_id"), F.lit(UNKNOWN_USER))
    return rows.select("*", *group_columns(user, F.col("_transaction_id")))


def _amount(event: str, field: str) -> Column:
    return (F.when(F.col("event_name") == event,
                   F.coalesce(F.col(f"ecommerce.{field}"), F.lit(0.0)))
             .otherwise(F.lit(0.0)))


def _present(purchase_field: str, refund_field: str) -> Column:
    name = F.col("event_name")
    return (F.when(name == "purchase", F.col(f"ecommerce.{purchase_field}").isNotNull())
             .when(name == "refund", F.col(f"ecommerce.{refund_field}").isNotNull())
             .otherwise(F.lit(False)))


def shape_transactions(kept: DataFrame, *more: Column) -> DataFrame:
    """Project kept commerce rows to the base table's columns and any others."""
    purchase = F.col("event_name") == "purchase"
    refund = F.col("event_name") == "refund"
    gross_local = _amount("purchase", "purchase_revenue")
    refund_local = _amount("refund", "refund_value")
    gross_usd = _amount("purchase", "purchase_revenue_in_usd")
    refund_usd = _amount("refund", "refund_value_in_usd")
    local_present = _present("purchase_revenue", "refund_value")
    usd_present = _present("purchase_revenue_in_usd", "refund_value_in_usd")
    return kept.select(
        "user_id", "user_pseudo_id", "event_name",
        F.try_to_date(F.col("event_date"), "yyyyMMdd").alias("event_date"),
        F.timestamp_micros(F.col("event_timestamp")).alias("event_timestamp"),
        F.col("_transaction_id").alias("source_transaction_id"),
        group_key_text().alias("transaction_event_key"),
        F.col("_currency").alias("currency"),
        F.col("user_id").isNotNull().alias("analysis_eligible"),
        F.col("_transaction_id").isNull().alias("transaction_id_missing"),
        F.when(purchase, 1).otherwise(0).cast("bigint").alias("purchase_event"),
        F.when(refund, 1).otherwise(0).cast("bigint").alias("refund_event"),
        gross_local.alias("gross_revenue_local"),
        refund_local.alias("refund_revenue_local"),
        (gross_local - refund_local).alias("net_revenue_local"),
        gross_usd.alias("gross_revenue_usd"),
        refund_usd.alias("refund_revenue_usd"),
        (gross_usd - refund_usd).alias("net_revenue_usd"),
        local_present.alias("local_value_present"),
        usd_present.alias("usd_value_present"),
        (local_present | usd_present).alias("revenue_value_present"),
        *more,
    )


def transaction_base(events: DataFrame, daily_only: bool = True) -> DataFrame:
    """Deduplicated purchases and refunds of the daily shards, or of all rows (21 columns).

    One shuffle, on the group columns; the event filter and the nested
    ``ecommerce`` fields are pushed into the Parquet scan.
    """
    return shape_transactions(keep_survivors(keyed_commerce_rows(events, daily_only)))
