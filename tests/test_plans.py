"""The nine-table refresh: prerequisites, reruns and resuming a stopped run."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from shopvalue import jobs
from shopvalue.operators.customers import customer_summary
from shopvalue.operators.transactions import transaction_base
from shopvalue.operators.monthly import session_frame
from shopvalue.plans import activity as ac
from shopvalue.plans import pipeline as pl
from shopvalue.plans.store import TableStore

from tests.conftest import data_dir


def test_analysis_needs_base_tables(spark, scratch_dir):
    out = os.path.join(scratch_dir, "no-base")
    with pytest.raises(pl.MissingPrerequisite):
        pl.customer_value_analysis(spark, data_dir("sf0.001"), out)


def test_stopped_run_resumes_to_clean_result(spark, scratch_dir):
    source = data_dir("sf0.001")
    out = os.path.join(scratch_dir, "resume")
    pl.run_steps(spark, pl.Source.folder(source), out, ("transaction_base", "data_quality"))
    # A version folder left by a write that never finished.
    spark.range(2).write.parquet(os.path.join(out, "customer_summary", "_version=unfinished"))
    done = {r["table_name"]: r["rows"] for r in pl.resumed_refresh_run(spark, source, out).collect()}
    assert set(done) == set(pl.ALL_TABLES)
    store = TableStore(spark, out)
    want = jobs.customer_summary(spark, source)
    got = store.read("customer_summary").select(*want.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    again = {r["table_name"]: r["rows"] for r in pl.full_refresh_run(spark, source, out).collect()}
    assert again == done


def test_stale_tables_are_rebuilt(spark, scratch_dir):
    out = os.path.join(scratch_dir, "stale")
    pl.base_tables_build(spark, data_dir("sf0.001"), out)
    small = TableStore(spark, out).published("transaction_base")
    pl.run_steps(spark, pl.Source.folder(data_dir("sf0.01")), out, ("transaction_base",), resume=True)
    assert TableStore(spark, out).published("transaction_base").fingerprint != small.fingerprint


def test_one_table_counts_every_row(spark, scratch_dir):
    source = data_dir("sf0.001")
    months = pl.single_table_refresh(spark, source, os.path.join(scratch_dir, "one-table")).collect()
    dated = jobs.events(spark, source).where("try_to_date(event_date, 'yyyyMMdd') IS NOT NULL").count()
    assert sum(r["events"] for r in months) == dated
    with pytest.raises(ValueError, match="pattern"):
        pl.single_table_refresh(spark, source, os.path.join(scratch_dir, "pattern"), "export_*")


def test_trailing_days_leave_older_shards_out(spark, scratch_dir):
    source = data_dir("sf0.01")
    got = pl.trailing_year_refresh(spark, source, os.path.join(scratch_dir, "year"))
    shards = [r[0] for r in jobs.events(spark, source).select("source_table").distinct().collect()]
    last = max(s for s in shards if len(s) == 15)
    year = jobs.events(spark, source).where(
        f"datediff(to_date('{last[7:]}', 'yyyyMMdd'), try_to_date(substr(source_table, 8), 'yyyyMMdd')) < 365")
    want = customer_summary(transaction_base(year)).select(*got.columns)
    assert got.count() == want.count() < jobs.customer_summary(spark, source).count()
    keys = ["user_id", "order_count", "days_since_last_purchase"]
    assert got.select(keys).exceptAll(want.select(keys)).count() == 0


def test_dashboard_needs_its_tables(spark, scratch_dir):
    source, out = data_dir("sf0.01"), os.path.join(scratch_dir, "dashboard")
    pl.base_tables_build(spark, source, out)
    with pytest.raises(pl.MissingPrerequisite, match="monthly_metrics"):
        pl.dashboard_data_build(spark, out)
    pl.full_refresh_run(spark, source, out)
    rows = {r["dataset_name"]: r for r in pl.dashboard_data_build(spark, out).collect()}
    # Fewer than 100 customers: each is a group of its own, and the curve starts at the origin.
    customers = TableStore(spark, out).read("customer_summary").count()
    assert customers < 100 and rows["concentration_curve"]["rows"] == customers + 1
    assert len(rows) == 9 and rows["report_changes"]["rows"] == 26
    assert str(rows["insights"]["reporting_month"]) == "2024-09-01" and rows["insights"]["reporting_month_is_complete"]


def test_dashboard_refuses_tables_of_different_refreshes(spark, scratch_dir):
    out = os.path.join(scratch_dir, "mixed")
    pl.full_refresh_run(spark, data_dir("sf0.01"), out)
    pl.dashboard_data_build(spark, out)
    before = TableStore(spark, out).published(pl.DASHBOARD)
    pl.run_steps(spark, pl.Source.folder(data_dir("odd")), out, pl.BASE_TABLES)
    with pytest.raises(pl.MixedRefresh):
        pl.dashboard_data_build(spark, out)
    assert TableStore(spark, out).published(pl.DASHBOARD) == before
    assert pl.dashboard_data(spark, out, "report_changes").count() == 26


def test_the_export_is_scanned_once_for_commerce_and_once_for_traffic(spark, monkeypatch):
    """The commerce rows are kept before the result is planned, whose plan reads the export for traffic alone."""
    scans = []
    kept = jobs._kept

    def counted(rows):
        scans.append(rows._jdf.queryExecution().executedPlan().toString().count("export_events.parquet"))
        return kept(rows)

    monkeypatch.setattr(jobs, "_kept", counted)
    for job in (jobs.metric_long, jobs.monthly_metric_changes, jobs.monthly_series, jobs.report_month):
        scans.clear()
        result = job(spark, data_dir("sf0.001"))
        traffic = result._jdf.queryExecution().optimizedPlan().toString()
        assert sum(scans) == 1, job.__name__
        assert traffic.count("Relation [event_date") <= 2  # the reporting month reads the same traffic counts


def test_files_of_a_clustered_table_have_separate_ranges(spark, tmp_path):
    rows = spark.range(5000).selectExpr("id % 3 = 0 AS again", "cast(id * 7919 % 5000 AS string) AS name")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        written = TableStore(spark, str(tmp_path)).write("t", rows, "f", cluster_by=("again", "name"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ranges = []
    for file in os.listdir(written.path):
        if file.endswith(".parquet"):
            found = pq.read_table(os.path.join(written.path, file)).to_pylist()
            keys = [(r["again"], r["name"]) for r in found]
            ranges.append((min(keys), max(keys)))
    ranges.sort()
    assert len(ranges) > 2 and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_tables_by_user_join_and_count_without_a_shuffle(spark, tmp_path):
    source = data_dir("sf0.001")
    value = ac.write_by_user(jobs.customer_summary(spark, source).select(*ac.VALUE_COLUMNS), "test_value", str(tmp_path))
    activity = ac.write_by_user(ac.customer_activity(session_frame(jobs.events(spark, source))), "test_activity", str(tmp_path))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        profile = ac.activity_profile(value, activity)
        plan = profile._jdf.queryExecution().executedPlan().toString()
        assert profile.count() == value.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan
