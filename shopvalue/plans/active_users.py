"""Active and returning users of any date range from one stored summary per day.

A day's summary is a Theta sketch of its active users.  Sketches of several
days unite, and two ranges intersect, without the events.  New shards only
add to the sketches of the days that they have rows for, late ones included;
adding a shard twice changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopvalue.operators.monthly import session_frame
from shopvalue.plans.state import PartitionedState
from shopvalue.session import checkpoint_root
from shopvalue.sources.export import read_export

#: A sketch holds up to 2^16 users exactly; beyond that its standard error is 0.4 %.
SKETCH_BITS = 16

SUMMARY = T.StructType([
    T.StructField("event_day", T.DateType()),
    T.StructField("users", T.BinaryType()),
    T.StructField("month", T.StringType()),
])


def _united(users: str = "users") -> Column:
    return F.theta_union_agg(users, SKETCH_BITS).alias("users")


class DailyUsers:
    """Summaries of active users by day, under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.state = PartitionedState(spark, folder, SUMMARY, "month")

    def add(self, events: DataFrame) -> None:
        """Add the active users of some shards; earlier events are not read."""
        active = session_frame(events).where(F.col("active_event") & F.col("analytics_user_key").isNotNull())
        new = active.groupBy("event_day").agg(F.theta_sketch_agg("analytics_user_key", SKETCH_BITS).alias("users"))
        new = new.withColumn("month", F.date_format("event_day", "yyyy-MM")).checkpoint()
        months = self.state.partitions_of(new)
        if months:
            self.state.replace(self.state.read(months).unionByName(new).groupBy("event_day", "month").agg(_united()), months)

    def between(self, first: str, last: str) -> DataFrame:
        """One row: the number of users active from the first to the last date."""
        chosen = self.state.read().where(F.col("event_day").between(first, last))
        return chosen.agg(_united()).select(F.coalesce(F.theta_sketch_estimate("users"), F.lit(0)).alias("users"))

    def rolling(self) -> DataFrame:
        """Users of each active day, of the 7 and 28 days up to it, and those also active in the 28 days before.

        28 days are put together from four weeks, so a summary is copied 11
        times instead of 56.
        """
        days = self.state.read().select("event_day", "users")
        weeks = _spread(days, range(7)).checkpoint()
        months = _spread(weeks, range(0, 28, 7)).checkpoint()
        before = months.select(F.date_add("event_day", 28).alias("event_day"), F.col("users").alias("before"))
        joined = (days.withColumnRenamed("users", "day")
                  .join(weeks.withColumnRenamed("users", "week"), "event_day")
                  .join(months.withColumnRenamed("users", "month"), "event_day")
                  .join(before, "event_day", "left"))
        returning = F.when(F.col("before").isNotNull(), F.theta_sketch_estimate(F.theta_intersection("month", "before")))
        return joined.select(
            "event_day", F.theta_sketch_estimate("day").alias("active_1d"), F.theta_sketch_estimate("week").alias("active_7d"),
            F.theta_sketch_estimate("month").alias("active_28d"), F.coalesce(returning, F.lit(0)).alias("returning_28d"),
        ).orderBy("event_day")


def _spread(days: DataFrame, offsets: range) -> DataFrame:
    """For each date, the users of the dates that lie the given days before it."""
    later = F.explode(F.array(*[F.date_add("event_day", k) for k in offsets]))
    return days.select(later.alias("event_day"), "users").groupBy("event_day").agg(_united())


def rolling_active_users(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Daily, weekly and 28-day active users of the export in a folder."""
    root = checkpoint_root(spark)
    summaries = DailyUsers(spark, state_dir or f"{root}/daily-users-{uuid.uuid4().hex}")
    summaries.add(read_export(spark, f"{source_dir.rstrip('/')}/export_events.parquet"))
    return summaries.rolling()
