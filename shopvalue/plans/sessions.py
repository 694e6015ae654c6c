"""Gives events without a session id the session of their visit.

A visit is a device's events without a pause of more than half an hour.  It
is found day by day, so that a device in constant use is spread over many
tasks.  What may reach over midnight, the first and the last visit of each
day, is then joined up in a second step that sees two rows per device and day.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopvalue.operators.monthly import SESSION_EVENT_COLUMNS, session_frame
from shopvalue.plans.store import TableStore, file_listing, input_fingerprint
from shopvalue.session import checkpoint_root
from shopvalue.sources.export import read_export

TABLE = "event_sessions"
PAUSE_MICROS = 30 * 60 * 1_000_000
DAY_MICROS = 24 * 3600 * 1_000_000

_ALL_BEFORE = (Window.unboundedPreceding, Window.currentRow)
_ALL_AFTER = (Window.currentRow, Window.unboundedFollowing)


def _visits_by_day(moments: DataFrame) -> DataFrame:
    """Numbers the visits of each device and day, with the nearest session keys before and after each moment."""
    day = Window.partitionBy("device", "day").orderBy("time")
    pause = F.coalesce(F.col("time") - F.lag("time").over(day) > PAUSE_MICROS, F.lit(False))
    numbered = moments.withColumn("day", F.floor(F.col("time") / DAY_MICROS)).withColumn("_pause", pause.cast("int"))
    numbered = numbered.withColumn("visit", F.sum("_pause").over(day.rowsBetween(*_ALL_BEFORE))).drop("_pause")
    visit = Window.partitionBy("device", "day", "visit").orderBy("time")
    return numbered.withColumn("before", F.last("key", ignorenulls=True).over(visit.rowsBetween(*_ALL_BEFORE))).withColumn(
        "after", F.first("key", ignorenulls=True).over(visit.rowsBetween(*_ALL_AFTER)))


def _over_midnight(visits: DataFrame) -> DataFrame:
    """For each day's first and last visit: when it really began, and the keys it has on other days."""
    spans = visits.groupBy("device", "day", "visit").agg(
        F.min("time").alias("first_time"), F.max("time").alias("last_time"),
        F.min_by("after", "time").alias("first_key"), F.max_by("before", "time").alias("last_key"))
    ends = F.max("visit").over(Window.partitionBy("device", "day"))
    outer = spans.withColumn("_last", ends).where("visit = 0 OR visit = _last").drop("_last")
    device = Window.partitionBy("device").orderBy("day", "visit")
    goes_on = (F.col("visit") == 0) & (F.col("first_time") - F.lag("last_time").over(device) <= PAUSE_MICROS)
    chained = outer.withColumn("_new", (~F.coalesce(goes_on, F.lit(False))).cast("int")).withColumn(
        "_chain", F.sum("_new").over(device.rowsBetween(*_ALL_BEFORE)))
    chain = Window.partitionBy("device", "_chain").orderBy("day", "visit")
    return chained.select(
        "device", "day", "visit", F.min("first_time").over(chain.rowsBetween(*_ALL_BEFORE)).alias("began"),
        F.last("last_key", ignorenulls=True).over(chain.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.first("first_key", ignorenulls=True).over(chain.rowsBetween(1, Window.unboundedFollowing)).alias("later"))


def with_inferred_sessions(sessions: DataFrame) -> DataFrame:
    """Every event with its final session, and whether that session was inferred.

    An event without a session key takes the key of the latest event of its
    visit up to then, else the first one after it, at equal times the smallest
    key.  A visit without any key is one inferred session.
    """
    events = sessions.where(F.col("user_pseudo_id").isNotNull() & (F.col("event_name") != "refund"))
    moments = events.groupBy(F.col("user_pseudo_id").alias("device"), F.col("event_timestamp").alias("time")).agg(
        F.min("session_key").alias("key"))
    visits = _visits_by_day(moments).checkpoint()
    joined = visits.join(_over_midnight(visits), ["device", "day", "visit"], "left")
    first_time = F.min("time").over(Window.partitionBy("device", "day", "visit"))
    placed = joined.select(
        "device", "time", F.coalesce("before", "earlier", "after", "later").alias("found"),
        F.concat("device", F.lit("~"), F.coalesce("began", first_time).cast("string")).alias("made"))
    same = (events["user_pseudo_id"] == placed["device"]) & (events["event_timestamp"] == placed["time"])
    return events.join(placed, same).select(
        *[events[c] for c in SESSION_EVENT_COLUMNS], events["event_timestamp"],
        F.coalesce(events["session_key"], "found", "made").alias("final_session"),
        F.coalesce(events["session_key"], "found").isNull().alias("inferred"))


def session_repair(events: DataFrame) -> DataFrame:
    """Monthly counts of sessions before and after, from events with their final session."""
    lost = F.col("session_key").isNull()
    counts = events.groupBy("month").agg(
        F.count_if(lost).alias("events_without_session"), F.count_if(lost & ~F.col("inferred")).alias("joined_events"))
    kinds = F.array(F.struct(F.lit(True).alias("final"), F.col("final_session").alias("key"), "inferred"),
                    F.struct(F.lit(False).alias("final"), F.col("session_key").alias("key"), F.lit(False).alias("inferred")))
    keys = events.select("month", F.explode(kinds).alias("k")).where("k.key IS NOT NULL").select("month", "k.*").distinct()
    sessions = keys.groupBy("month").agg(
        F.count_if("inferred").alias("inferred_sessions"), F.count_if(~F.col("final")).alias("sessions_before"),
        F.count_if("final").alias("sessions_after"))
    return counts.join(sessions, "month").orderBy("month")


def inferred_sessions(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every event of an export with its final session and count what changed by month."""
    path = f"{source_dir.rstrip('/')}/export_events.parquet"
    store = TableStore(spark, output_dir or f"{checkpoint_root(spark)}/sessions-{uuid.uuid4().hex}")
    events = with_inferred_sessions(session_frame(read_export(spark, path)))
    store.write(TABLE, events, input_fingerprint(file_listing(spark, path)), partition_by=("month",))
    return session_repair(store.read(TABLE))
