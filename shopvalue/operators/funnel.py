"""The purchase funnel of sessions that took its steps in order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopvalue.functions.numeric import ratio
from shopvalue.operators.monthly import FUNNEL_STEPS

#: A session's events are first matched an hour at a time, so a very long session is spread over many tasks.
SLOT_MICROS = 3600 * 1_000_000


def _walk(events: Column, reached: Column) -> Column:
    """How far events in order lead from the number of steps reached before them, and when each further step came."""
    start = F.struct(reached.alias("reached"), F.array().cast("array<bigint>").alias("times"))
    return F.aggregate(events, start, lambda at, e: F.when(
        e["step"] == at["reached"],
        F.struct((at["reached"] + 1).alias("reached"), F.array_append(at["times"], e["time"]).alias("times")),
    ).otherwise(at))


def _join_walks(slots: Column) -> Column:
    """The whole session's walk from those of its slots in order."""
    start = F.struct(F.lit(0).alias("reached"), F.array().cast("array<bigint>").alias("times"))
    return F.aggregate(slots, start, lambda at, slot: F.when(
        at["reached"] < len(FUNNEL_STEPS),
        F.struct(F.get(slot["walks"], at["reached"])["reached"].alias("reached"),
                 F.concat(at["times"], F.get(slot["walks"], at["reached"])["times"]).alias("times")),
    ).otherwise(at))


def session_walks(sessions: DataFrame) -> DataFrame:
    """(month, reached, times) of every session: the steps it reached in order and the time of each.

    A step is reached at its earliest event not before the time of the step
    before it.  What a slot adds depends only on the steps reached earlier, so
    each slot keeps one short walk for every possible start, and a session is
    put together from these instead of from its events.
    """
    step = F.array_position(F.array(*map(F.lit, FUNNEL_STEPS)), F.col("event_name")).cast("int") - 1
    event = F.when(step >= 0, F.struct(F.col("event_timestamp").alias("time"), step.alias("step")))
    slots = sessions.where(F.col("session_key").isNotNull()).groupBy(
        "session_key", F.floor(F.col("event_timestamp") / SLOT_MICROS).alias("slot")).agg(
        F.min("event_day").alias("day"), F.sort_array(F.collect_set(event)).alias("events"))
    starts = F.array(*[F.lit(k) for k in range(len(FUNNEL_STEPS))])
    walked = slots.select("session_key", "slot", "day", F.transform(
        starts, lambda reached: _walk(F.col("events"), reached)).alias("walks"))
    whole = walked.groupBy("session_key").agg(
        F.trunc(F.min("day"), "MM").alias("month"),
        F.sort_array(F.collect_list(F.struct("slot", "walks"))).alias("slots"))
    return whole.select("month", _join_walks(F.col("slots")).alias("walk")).select("month", "walk.reached", "walk.times")


def ordered_session_funnel(sessions: DataFrame) -> DataFrame:
    """Per month and step: sessions that reached it in order, the rate and the mean time from the step before."""
    numbers = range(1, len(FUNNEL_STEPS) + 1)
    times = F.col("times")
    per_month = session_walks(sessions).groupBy("month").agg(
        F.count(F.lit(1)).alias("n0"),
        *[F.count_if(F.col("reached") >= k).alias(f"n{k}") for k in numbers],
        *[F.avg((F.get(times, F.lit(k - 1)) - F.get(times, F.lit(k - 2))) / 1e6).alias(f"seconds{k}") for k in numbers if k > 1])
    steps = F.explode(F.array(*[F.struct(
        F.lit(k).cast("bigint").alias("step_number"), F.lit(name).alias("step_name"), F.col("n0").alias("month_sessions"),
        F.col(f"n{k}").alias("sessions"), ratio(f"n{k}", f"n{k - 1}").alias("rate_from_previous"),
        (F.col(f"seconds{k}") if k > 1 else F.lit(None).cast("double")).alias("average_seconds_from_previous"))
        for k, name in zip(numbers, FUNNEL_STEPS)]))
    return per_month.select("month", steps.alias("step")).select("month", "step.*").orderBy("month", "step_number")
