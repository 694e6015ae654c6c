"""Audits of the raw export and of the deduplication, to size data problems
before they reach the value tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopvalue.functions.numeric import ratio
from shopvalue.functions.params import int_or_text, param_value, text_of, wanted_params
from shopvalue.functions.text import clean_id, row_digest
from shopvalue.operators.dedup import GROUP_COLUMNS, survivor_values
from shopvalue.operators.transactions import COMMERCE_EVENTS, keyed_commerce_rows
from shopvalue.sources.export import daily_rows, is_daily_shard, shard_date

# Issues counted per event name by revenue_anomalies, in report order.
ANOMALY_ISSUES = ("missing_local", "missing_usd", "negative_local", "negative_usd",
                  "missing_transaction_id", "missing_user_id")


def param_lookup(events: DataFrame) -> DataFrame:
    """Currency, session id and engaged value of each daily event."""
    rows = daily_rows(events).withColumn(
        "_params", wanted_params(("currency", "ga_session_id", "session_engaged")))
    return rows.select(
        "event_date", "event_timestamp", "event_name", "user_pseudo_id",
        text_of(param_value("currency", "_params")).alias("currency"),
        param_value("ga_session_id", "_params")["int_value"].alias("ga_session_id"),
        int_or_text(param_value("session_engaged", "_params")).alias("session_engaged_value"),
    )


def transaction_dedup(events: DataFrame) -> DataFrame:
    """Rows in, rows kept, rows removed and groups with copies, per event name."""
    groups = (keyed_commerce_rows(events)
              .groupBy(*GROUP_COLUMNS, "event_name")
              .agg(F.count(F.lit(1)).alias("_rows"),
                   F.count_if(F.col("_transaction_id").isNull()).alias("_no_id")))
    return groups.groupBy("event_name").agg(
        F.sum("_rows").cast("bigint").alias("input_rows"),
        F.count(F.lit(1)).alias("kept_rows"),
        (F.sum("_rows") - F.count(F.lit(1))).cast("bigint").alias("removed_rows"),
        F.count_if(F.col("_rows") >= 2).alias("multi_row_groups"),
        F.sum("_no_id").cast("bigint").alias("rows_without_transaction_id"),
    )


def identity_split_transactions(transactions: DataFrame) -> DataFrame:
    """Purchase ids kept under two or more identities."""
    identity = F.coalesce(F.col("user_id"), F.col("user_pseudo_id"), F.lit("__unknown_user__"))
    per_identity = (transactions
                    .where((F.col("event_name") == "purchase") & F.col("source_transaction_id").isNotNull())
                    .groupBy("source_transaction_id", identity.alias("_identity"))
                    .agg(F.count(F.lit(1)).alias("_rows"),
                         F.count(F.col("user_id")).alias("_with_user")))
    return (per_identity.groupBy("source_transaction_id").agg(
        F.count(F.lit(1)).alias("identities"),
        F.sum("_rows").cast("bigint").alias("purchase_rows"),
        F.sum("_with_user").cast("bigint").alias("rows_with_user_id"),
    ).where(F.col("identities") >= 2))


def cross_month_duplicates(sessions: DataFrame) -> DataFrame:
    """Purchase groups whose copies fall in two or more months."""
    rows = (sessions.where(F.col("event_name") == "purchase")
            .withColumn("_transaction_id", clean_id(F.col("ecommerce.transaction_id")))
            .where(F.col("_transaction_id").isNotNull())
            .withColumn("_user_key", F.coalesce(F.col("analytics_user_key"), F.lit("__unknown__"))))
    # With the survivor values as a struct, max_by picks the kept row's month.
    rank = F.struct(*[v.alias(f"v{i}") for i, v in enumerate(survivor_values())])
    return (rows.groupBy(F.col("_user_key").alias("user_key"),
                         F.col("_transaction_id").alias("source_transaction_id"))
            .agg(F.max_by("month", rank).alias("kept_month"),
                 F.min("month").alias("first_month"),
                 F.max("month").alias("last_month"),
                 F.count(F.lit(1)).alias("rows"))
            .where(F.col("first_month") != F.col("last_month")))


def refund_only_users(transactions: DataFrame) -> DataFrame:
    """Identified users with refunds and no purchase."""
    refund = F.col("event_name") == "refund"
    return (transactions.where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(
                F.count_if(F.col("event_name") == "purchase").alias("_purchases"),
                F.count_if(refund).alias("refund_event_count"),
                F.sum(F.when(refund, F.col("refund_revenue_local"))).alias("refund_revenue_local"),
                F.sum(F.when(refund, F.col("refund_revenue_usd"))).alias("refund_revenue_usd"),
                F.min(F.when(refund, F.col("event_date"))).alias("first_refund_date"),
                F.max(F.when(refund, F.col("event_date"))).alias("last_refund_date"))
            .where((F.col("_purchases") == 0) & (F.col("refund_event_count") > 0))
            .drop("_purchases"))


def currency_breakdown(transactions: DataFrame) -> DataFrame:
    """Purchases and gross revenue per raw currency text."""
    return (transactions.where(F.col("event_name") == "purchase")
            .groupBy("currency").agg(
                F.count(F.lit(1)).alias("purchase_events"),
                F.sum("gross_revenue_local").alias("gross_revenue_local"),
                F.sum("gross_revenue_usd").alias("gross_revenue_usd"),
                F.count_if(F.col("local_value_present")).alias("events_with_local_value"),
                F.count_if(F.col("usd_value_present")).alias("events_with_usd_value")))


def revenue_anomalies(transactions: DataFrame) -> DataFrame:
    """Counts per event name and issue; all twelve rows, zeros included."""
    purchase = F.col("event_name") == "purchase"
    local = F.when(purchase, F.col("gross_revenue_local")).otherwise(F.col("refund_revenue_local"))
    usd = F.when(purchase, F.col("gross_revenue_usd")).otherwise(F.col("refund_revenue_usd"))
    flags: dict[str, Column] = {
        "missing_local": ~F.col("local_value_present"),
        "missing_usd": ~F.col("usd_value_present"),
        "negative_local": local < 0,
        "negative_usd": usd < 0,
        "missing_transaction_id": F.col("transaction_id_missing"),
        "missing_user_id": F.col("user_id").isNull(),
    }
    counted = transactions.agg(*[
        F.count_if((F.col("event_name") == name) & flags[issue]).alias(f"{name}:{issue}")
        for name in COMMERCE_EVENTS for issue in ANOMALY_ISSUES])
    cells = [F.struct(F.lit(name).alias("event_name"), F.lit(issue).alias("issue"),
                      F.col(f"`{name}:{issue}`").alias("rows"))
             for name in COMMERCE_EVENTS for issue in ANOMALY_ISSUES]
    return counted.select(F.inline(F.array(*cells)))


def export_day_coverage(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per calendar day: shard listed, rows in its shard, rows dated then, late rows."""
    rows = daily_rows(events).select(
        shard_date(F.col("source_table")).alias("_shard_day"),
        F.try_to_date(F.col("event_date"), "yyyyMMdd").alias("_event_day"))
    facts = rows.select(F.explode(F.array(
        F.struct(F.col("_shard_day").alias("day"), F.lit(1).alias("s"), F.lit(0).alias("e"),
                 F.when(F.col("_event_day") < F.col("_shard_day"), 1).otherwise(0).alias("l")),
        F.struct(F.col("_event_day").alias("day"), F.lit(0).alias("s"), F.lit(1).alias("e"),
                 F.lit(0).alias("l")),
    )).alias("f")).where(F.col("f.day").isNotNull())
    listed = catalog.where(is_daily_shard(F.col("table_name"))).select(
        shard_date(F.col("table_name")).alias("day")).where(F.col("day").isNotNull())
    zero = F.lit(0).cast("bigint")
    known = (facts.groupBy(F.col("f.day").alias("day"))
             .agg(F.sum("f.s").alias("s"), F.sum("f.e").alias("e"), F.sum("f.l").alias("l"))
             .withColumn("listed", F.lit(False))
             .unionByName(listed.select("day", zero.alias("s"), zero.alias("e"), zero.alias("l"), F.lit(True).alias("listed")))
             .groupBy("day").agg(*[F.sum(c).alias(c) for c in "sel"], F.bool_or("listed").alias("listed")))
    # One row for each known day meets here: as many as the history has days,
    # whatever the data volume.  Each row then fills the gap up to the next.
    bound = F.when(F.col("listed") | (F.col("e") > 0), F.col("day"))
    whole = Window.partitionBy()
    spans = (known.withColumn("_lo", F.min(bound).over(whole)).withColumn("_hi", F.max(bound).over(whole))
             .where(F.col("day").between(F.col("_lo"), F.col("_hi")))
             .withColumn("_until", F.coalesce(F.date_sub(F.lead("day").over(Window.orderBy("day")), 1), F.col("day"))))
    days = spans.withColumn("_each", F.explode(F.sequence("day", "_until")))
    own = F.col("_each") == F.col("day")
    return days.select(
        F.col("_each").alias("day"), (own & F.col("listed")).alias("daily_shard_listed"),
        *[F.when(own, F.col(c)).otherwise(zero).alias(name)
          for c, name in (("s", "shard_rows"), ("e", "event_rows"), ("l", "late_rows"))])


def late_arrivals(events: DataFrame) -> DataFrame:
    """Rows stored in another day's shard, by lag in days."""
    rows = daily_rows(events).select(
        "event_name",
        shard_date(F.col("source_table")).alias("_shard_day"),
        F.try_to_date(F.col("event_date"), "yyyyMMdd").alias("_event_day"))
    lagged = (rows.where(F.col("_event_day").isNotNull() & F.col("_shard_day").isNotNull())
              .withColumn("lag_days", F.datediff("_shard_day", "_event_day").cast("bigint"))
              .where(F.col("lag_days") != 0))
    per_day = lagged.groupBy("lag_days", "_event_day").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("event_name").isin(*COMMERCE_EVENTS)).alias("_commerce"))
    return per_day.groupBy("lag_days").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.sum("_commerce").cast("bigint").alias("commerce_rows"),
        F.count(F.lit(1)).alias("distinct_event_days"),
    )


def exact_duplicate_rows(events: DataFrame) -> DataFrame:
    """Per export table: rows, distinct rows and exact repeats.

    Rows are told apart by a digest of every column (nested values included),
    so 32 bytes of each are shuffled, not the whole row.
    """
    digests = events.select("source_table", row_digest(events.columns).alias("_digest"))
    distinct = digests.groupBy("source_table", "_digest").agg(F.count(F.lit(1)).alias("_copies"))
    return distinct.groupBy("source_table").agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
    )


SHARED_DEVICE_MIN_USERS = 2


def kiosk_device_share(sessions: DataFrame, kept: DataFrame) -> DataFrame:
    """Per month: how much traffic and how many orders come from shared
    devices, to judge how far device-based counts are skewed by them.

    A device (``user_pseudo_id``) is shared when it carried at least two
    distinct user ids anywhere in the history.  Events without a device
    count in the totals and are never shared.  Orders are the deduplicated
    purchases of the monthly tables, on the device of the kept row.

    One lineage per source: events become (device, month, kind, key) facts,
    with user ids kept across months, grouped once; the per-device rows
    (a few per device and month) then get the device's id count from a
    window over the device.  A device holding a third of all events is
    spread over many tasks until it is one row per month.
    """
    device = F.col("user_pseudo_id").alias("device")
    no_month = F.lit(None).cast("date")

    def fact(month: Column, kind: str, key: Column) -> Column:
        return F.struct(month.alias("month"), F.lit(kind).alias("kind"), key.alias("key"))

    facts = F.array(
        fact(F.col("month"), "e", F.lit("")),
        fact(F.col("month"), "s", F.col("session_key")),
        fact(no_month, "i", F.col("user_id")),
    )
    per_key = (sessions.select(device, F.explode(facts).alias("f"))
               .where(F.col("f.key").isNotNull())
               .groupBy("device", F.col("f.month").alias("month"), F.col("f.kind").alias("kind"),
                        F.col("f.key").alias("key"))
               .agg(F.count(F.lit(1)).alias("rows")))
    kind = F.col("kind")
    traffic = per_key.groupBy("device", "month").agg(
        F.coalesce(F.sum(F.when(kind == "e", F.col("rows"))), F.lit(0)).cast("bigint").alias("events"),
        F.count_if(kind == "s").alias("sessions"),
        F.count_if(kind == "i").alias("user_ids"),
        F.lit(0).cast("bigint").alias("orders"),
    )
    orders = (kept.where(F.col("event_name") == "purchase")
              .groupBy(device, "month").agg(F.count(F.lit(1)).alias("orders"))
              .select("device", "month", F.lit(0).cast("bigint").alias("events"),
                      F.lit(0).cast("bigint").alias("sessions"), F.lit(0).cast("bigint").alias("user_ids"),
                      "orders"))
    per_device = traffic.unionByName(orders).groupBy("device", "month").agg(
        *[F.sum(c).alias(c) for c in ("events", "sessions", "user_ids", "orders")])
    flagged = (per_device
               .withColumn("_shared", F.col("device").isNotNull()
                           & (F.max("user_ids").over(Window.partitionBy("device")) >= SHARED_DEVICE_MIN_USERS))
               .where(F.col("month").isNotNull()))
    shared = F.col("_shared")
    active = (F.col("events") > 0) | (F.col("orders") > 0)
    per_month = flagged.groupBy("month").agg(
        F.count_if(F.col("device").isNotNull() & active).alias("devices"),
        F.count_if(shared & active).alias("shared_devices"),
        *[x for c in ("events", "sessions", "orders") for x in (
            F.sum(c).cast("bigint").alias(c),
            F.coalesce(F.sum(F.when(shared, F.col(c))), F.lit(0)).cast("bigint").alias(f"shared_device_{c}"))],
    )
    return per_month.select(
        "month", "devices", "shared_devices",
        ratio("shared_devices", "devices").alias("shared_device_rate"),
        "events", "shared_device_events", ratio("shared_device_events", "events").alias("event_share"),
        "sessions", "shared_device_sessions", ratio("shared_device_sessions", "sessions").alias("session_share"),
        "orders", "shared_device_orders", ratio("shared_device_orders", "orders").alias("order_share"),
    )
