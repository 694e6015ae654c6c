"""Stored sketches against exact figures: daily users and cohort values."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from shopvalue import jobs
from shopvalue.plans.active_users import DailyUsers
from shopvalue.plans.value_summaries import acquisition_value_quantiles
from shopvalue.sources.export import shard_date

from tests.conftest import data_dir


def test_late_shards_only_add_to_their_days(spark, tmp_path):
    events = jobs.events(spark, data_dir("sf0.01"))
    whole, grown = DailyUsers(spark, f"{tmp_path}/whole"), DailyUsers(spark, f"{tmp_path}/grown")
    whole.add(events)
    even = F.dayofyear(shard_date(F.col("source_table"))) % 2 == 0
    grown.add(events.where(even))
    grown.add(events.where(~even))
    grown.add(events.where(even))
    assert grown.rolling().collect() == whole.rolling().collect()
    exact = jobs.session_events(spark, data_dir("sf0.01")).where(
        "active_event AND event_day BETWEEN '2023-03-05' AND '2023-06-20'").select("analytics_user_key").where(
        "analytics_user_key IS NOT NULL").distinct().count()
    assert whole.between("2023-03-05", "2023-06-20").first()[0] == exact > 0
    assert whole.between("1999-01-01", "1999-12-31").first()[0] == 0


def test_large_days_stay_within_two_per_cent(spark, tmp_path):
    """Users made up for the test: 300,000 in January, of whom 100,000 return in February."""
    from shopvalue.schema import EXPORT_EVENTS

    ids = spark.range(500_000).withColumn("february", F.col("id") >= 300_000)
    user = F.concat(F.lit("d"), F.when(F.col("february"), F.col("id") - 300_000).otherwise(F.col("id")).cast("string"))
    day = F.when(F.col("february"), "20240205").otherwise(F.lit("20240108"))
    made = {"event_date": day, "event_timestamp": F.lit(0), "event_name": F.lit("user_engagement"), "user_pseudo_id": user,
            "source_table": F.concat(F.lit("events_"), day)}
    events = ids.select(*[made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in EXPORT_EVENTS.fields])
    users = DailyUsers(spark, str(tmp_path))
    users.add(events)
    first, second = users.rolling().collect()
    assert math.isclose(first.active_28d, 300_000, rel_tol=0.02) and first.returning_28d == 0
    assert math.isclose(second.active_1d, 200_000, rel_tol=0.02)
    assert abs(second.returning_28d - 200_000) < 0.02 * 300_000


def test_value_quantiles_by_rank(spark):
    source = data_dir("sf0.01")
    basis = jobs.reporting_basis(spark, source).first()["table_basis"]
    values = defaultdict(list)
    for month, value in jobs.customer_summary(spark, source).select("first_purchase_month", f"net_revenue_{basis}").collect():
        values["all", "all"].append(value)
        if month:
            values["year", f"{month:%Y}"].append(value)
            values["season", f"{month:%m}"].append(value)
    got = acquisition_value_quantiles(spark, source).collect()
    assert len(got) == 4 * len(values)
    for r in got:
        own = sorted(values[r.group_type, r.group_label])
        assert r.customers == len(own)
        wanted, allowed = math.ceil(r.q_percent * len(own) / 100), max(1, len(own) // 100)
        ranks = [k for k, v in enumerate(own, 1) if v == r.net_value]
        assert ranks and ranks[0] - allowed <= wanted <= ranks[-1] + allowed
