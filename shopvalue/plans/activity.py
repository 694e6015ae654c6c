"""Customer value beside web activity, from tables laid out by customer.

Both tables are bucketed by ``user_id`` when they are written, so joining them
and counting by customer, now and in later analyses, moves no row between
tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvalue.operators.customers import customer_summary
from shopvalue.operators.monthly import session_frame
from shopvalue.operators.transactions import transaction_base
from shopvalue.plans.store import TableStore, file_listing, input_fingerprint
from shopvalue.session import checkpoint_root
from shopvalue.sources.export import read_export

VALUE, ACTIVITY, PROFILE = "customer_value_by_user", "customer_activity_by_user", "customer_activity_profile"
VALUE_COLUMNS = ("user_id", "order_count", "net_revenue_local", "net_revenue_usd", "last_purchase_date")


def write_by_user(rows: DataFrame, name: str, folder: str) -> DataFrame:
    """Writes a catalogue table bucketed by ``user_id``, one file for each bucket; replaces the table."""
    spark = rows.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (rows.repartition(buckets, "user_id").write.mode("overwrite").format("parquet").option("path", f"{folder}/{name}")
     .bucketBy(buckets, "user_id").sortBy("user_id").saveAsTable(name))
    return spark.table(name)


def customer_activity(sessions: DataFrame) -> DataFrame:
    """Days and sessions of each logged-in customer, and whether a product went to the cart."""
    seen = sessions.where(F.col("user_id").isNotNull() & (F.col("event_name") != "refund"))
    return seen.groupBy("user_id", "event_day", "session_key").agg(F.bool_or(F.col("event_name") == "add_to_cart").alias("cart"))


def activity_profile(value: DataFrame, activity: DataFrame) -> DataFrame:
    """Each customer's value with visits, and sessions since the last purchase."""
    later = F.coalesce(F.col("event_day") > F.col("last_purchase_date"), F.lit(False))
    facts = F.array(
        F.struct(F.lit("day").alias("kind"), F.col("event_day").cast("string").alias("key"), F.lit(False).alias("later"),
                 F.lit(False).alias("cart")),
        F.struct(F.lit("session").alias("kind"), F.col("session_key").alias("key"), later.alias("later"),
                 (later & F.col("cart")).alias("cart")))
    keys = (activity.join(value.select("user_id", "last_purchase_date"), "user_id")
            .select("user_id", F.explode(facts).alias("fact")).where("fact.key IS NOT NULL")
            .groupBy("user_id", "fact.kind", "fact.key").agg(F.bool_or("fact.later").alias("later"), F.bool_or("fact.cart").alias("cart")))
    day, session = F.col("kind") == "day", F.col("kind") == "session"
    counts = keys.groupBy("user_id").agg(
        F.count_if(day).alias("visit_days"), F.max(F.when(day, F.col("key"))).cast("date").alias("last_visit_date"),
        F.count_if(session).alias("sessions"), F.count_if(session & F.col("later")).alias("sessions_since_purchase"),
        F.count_if(session & F.col("cart")).alias("cart_sessions_since_purchase"))
    return value.join(counts, "user_id", "left").select(
        *VALUE_COLUMNS, F.coalesce("visit_days", F.lit(0)).alias("visit_days"), "last_visit_date",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("sessions", "sessions_since_purchase", "cart_sessions_since_purchase")])


def customer_activity_profile(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write value and activity by customer, then the profile table that joins them."""
    path = f"{source_dir.rstrip('/')}/export_events.parquet"
    events = read_export(spark, path)
    store = TableStore(spark, output_dir or f"{checkpoint_root(spark)}/activity-{uuid.uuid4().hex}")
    folder = f"{store.root}/by_user/{uuid.uuid4().hex}"
    value = write_by_user(customer_summary(transaction_base(events).checkpoint()).select(*VALUE_COLUMNS), VALUE, folder)
    activity = write_by_user(customer_activity(session_frame(events)), ACTIVITY, folder)
    store.write(PROFILE, activity_profile(value, activity), input_fingerprint(file_listing(spark, path)))
    return store.read(PROFILE)
