"""The clean event table, on hand-made rows and on the sample export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shopvalue.plans import curated
from shopvalue.plans.curated import EVENTS, QUARANTINE, build_curated_events, curated_events_build, distinct_events, without_overlaps
from shopvalue.plans.store import TableStore

from tests.conftest import data_dir
from tests.events_factory import event, frame, param

PLAIN = ["event_date", "event_name", "event_timestamp", "user_pseudo_id"]


def test_overlaps_repeats_and_undated_rows(spark, tmp_path):
    twice = event(seconds=1)
    rows = [
        twice, twice, {**twice, "source_table": "events_20240111"},          # one event in three rows
        {**twice, "source_table": "events_intraday_20240110"},               # replaced by the daily shard
        {**twice, "source_table": "events_intraday_20240112"},               # the day has no daily shard, the event has a row
        event(seconds=2, shard="events_intraday_20240112"),                  # only intraday
        event(seconds=3, params=[param("a", integer=1)]), event(seconds=3, params=[param("a", string="1")]),
        event(seconds=4, pseudo=None), event(seconds=4, pseudo=""),
        event(seconds=5, event_date="00000000"), event(seconds=5, event_date="00000000"),
        event(seconds=6, shard="events_backup_20240110"),
    ]
    store = TableStore(spark, str(tmp_path))
    for _ in range(2):  # a rerun replaces both tables
        got = build_curated_events(frame(spark, rows), store, "first")
        assert [tuple(r) for r in got.collect()] == [(None, 1, 1, 0), (dt.date(2024, 1, 10), 6, 3, 1)]
    kept = store.read(EVENTS)
    assert kept.count() == 6 and set(kept.columns) == {*frame(spark, rows).columns, "event_day"}
    assert kept.where(F.col("event_timestamp") == twice["event_timestamp"]).first()["source_table"] == "events_20240110"
    assert [r.event_date for r in store.read(QUARANTINE).collect()] == ["00000000"]


def test_only_the_events_themselves_are_shuffled(spark):
    rows = without_overlaps(frame(spark, [event(seconds=1)])).withColumn("event_day", F.to_date("event_date", "yyyyMMdd"))
    days = spark.createDataFrame([(dt.date(2024, 1, 10), 1)], "event_day date, rows bigint")
    plan = distinct_events(rows, days)._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "RepartitionByExpression":
        plan = plan.children().head()
    moved = [plan.output().apply(k).name() for k in range(plan.output().size())]
    assert sorted(moved) == sorted([*frame(spark, []).columns, "event_day", "_part"])


def test_repeats_in_a_day_of_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(curated, "FILE_ROWS", 2)
    rows = [event(seconds=s, pseudo=p, bundle=b) for s in range(5) for p in ("dev1", None) for b in (1, None)]
    rows += [{**rows[0], "event_timestamp": None}, {**rows[0], "event_params": None}, {**rows[0], "event_date": "none"}]
    copies = [{**r, "source_table": shard} for r in rows for shard in ("events_intraday_20240111", "events_20240110", "events_20240112")]
    store = TableStore(spark, str(tmp_path))
    got = build_curated_events(frame(spark, copies), store, "first")
    assert [tuple(r) for r in got.collect()] == [(None, 1, 2, 0), (dt.date(2024, 1, 10), 22, 44, 0)]
    assert {r[0] for r in store.read(EVENTS).select("source_table").collect()} == {"events_20240110"}


def test_no_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert build_curated_events(frame(spark, []), store, "none").count() == 0
    assert store.read(EVENTS).count() == store.read(QUARANTINE).count() == 0


def test_tables_hold_every_event_once_with_all_columns(spark, tmp_path):
    source = data_dir("sf0.01")
    counted = curated_events_build(spark, source, str(tmp_path)).agg(F.sum("events")).first()[0]
    store = TableStore(spark, str(tmp_path))
    raw = spark.read.parquet(f"{source}/export_events.parquet")
    written = store.read(EVENTS).select(*raw.columns).unionByName(store.read(QUARANTINE).select(*raw.columns))
    assert written.count() == counted == written.select(F.to_json(F.struct(*[c for c in raw.columns if c != "source_table"]), {
        "ignoreNullFields": "false"})).distinct().count()
    assert written.exceptAll(raw).count() == 0
