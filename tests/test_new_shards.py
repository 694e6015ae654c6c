"""Rows that arrive between two runs in one session, whatever the export's layout."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shopvalue import jobs
from shopvalue.operators.monthly import session_frame
from shopvalue.plans.incremental import touched_months
from shopvalue.streaming.jobs import read_export_stream, run_until_caught_up
from tests.conftest import data_dir
from tests.events_factory import event, frame


def _purchase(day, user, tid):
    return event("purchase", day, user_id=user, tid=tid, revenue=10.0, revenue_usd=11.0)


def test_later_runs_see_new_shards(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    export = os.path.join(folder, "export_events.parquet")
    frame(spark, [_purchase("20240110", "a", "t1")]).write.parquet(export)
    customers, months = jobs.customer_summary(spark, folder).count(), jobs.monthly_commerce(spark, folder).count()
    frame(spark, [_purchase("20240210", "b", "t2")]).write.mode("append").parquet(export)
    assert (customers, months) == (1, 1)
    assert jobs.customer_summary(spark, folder).count() == 2
    assert jobs.monthly_commerce(spark, folder).count() == 2
    assert jobs.data_quality(spark, folder).count() == 1


@pytest.mark.parametrize("layout", ["file", "folder", "tables"])
def test_streams_read_every_layout(spark, layout):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    export = os.path.join(folder, "export_events.parquet")
    rows = frame(spark, [_purchase(f"2024011{k}", "a", f"t{k}") for k in range(4)])
    if layout == "tables":
        rows.write.partitionBy("source_table").parquet(export)
    else:
        rows.coalesce(1).write.parquet(export if layout == "folder" else f"{export}-parts")
    if layout == "file":
        (part,) = [f for f in os.listdir(f"{export}-parts") if f.startswith("part-")]
        os.link(os.path.join(f"{export}-parts", part), export)
    seen = []
    run_until_caught_up(read_export_stream(spark, export), lambda df, _: seen.extend(r[0] for r in df.select("source_table").collect()),
                        os.path.join(folder, "progress"))
    assert sorted(seen) == [f"events_2024011{k}" for k in range(4)]


def test_a_late_first_purchase_touches_the_month_it_replaces(spark):
    old = frame(spark, [_purchase("20240310", "a", "t1"), _purchase("20240510", "b", "t2")])
    new = frame(spark, [_purchase("20240110", "a", "t0")])
    months = {str(r[0])[:7] for r in touched_months(old.unionByName(new), new).collect()}
    assert months == {"2024-01", "2024-03"}


def test_approximate_traffic_stays_within_two_percent(spark):
    source = data_dir("sf0.1")
    exact = jobs.monthly_traffic(spark, source)
    near = {r["month"]: r.asDict() for r in jobs.approx_monthly_traffic(spark, source).collect()}
    for row in exact.collect():
        for name, value in near[row["month"]].items():
            if isinstance(value, int) and not isinstance(value, bool) and name in row:
                assert abs(value - row[name]) <= 0.02 * row[name], (row["month"], name)
