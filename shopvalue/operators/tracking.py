"""Days on which tracking of an event broke off or counted twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Days that a day is compared with, and the place of the expected count among theirs.
COMPARED_DAYS = 28
MIDDLE = 14
#: Fewer events than this on both sides tell nothing.
LEAST_EVENTS = 20


def tracking_break_alerts(sessions: DataFrame) -> DataFrame:
    """Each platform's count of each event by day, beside the middle one of the 28 days before.

    A day on which other events came in counts as 0 for an event that is
    missing; days without any event are skipped.  Repeated rows count, so a
    shard that was loaded twice shows as 'doubled'.  Only the daily counts are
    kept and compared, never events.
    """
    pair = ("platform", "event_name")
    counts = sessions.groupBy("event_day", *pair).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    days = counts.agg(F.array_sort(F.collect_set("event_day")).alias("days"))
    by_day = counts.groupBy(*pair).agg(F.map_from_entries(F.collect_list(F.struct("event_day", "n"))).alias("by_day"))
    # One row of days beside each pair, so that missing days come out as zeros.
    daily = (by_day.crossJoin(F.broadcast(days)).select(*pair, "by_day", F.explode("days").alias("event_day"))
             .select("event_day", *pair, F.coalesce(F.try_element_at("by_day", "event_day"), F.lit(0)).alias("events")))

    in_order = Window.partitionBy(*pair).orderBy("event_day")
    before = F.collect_list("events").over(in_order.rowsBetween(-COMPARED_DAYS, -1))
    compared = daily.select("*", before.alias("_before")).where(F.size("_before") == COMPARED_DAYS).withColumn(
        "expected_events", F.array_sort("_before")[MIDDLE - 1])
    events, expected = F.col("events"), F.col("expected_events")
    status = (F.when(F.greatest(events, expected) < LEAST_EVENTS, "normal").when(events * 2 < expected, "broken")
              .when(events > expected * 2, "doubled").otherwise("normal"))
    return compared.select("event_day", *pair, "events", "expected_events", status.alias("status"))
