"""State tables: updates that stop half-way, merged shards, refreshed months and streamed customers."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import types as T

from shopvalue import jobs
from shopvalue.operators import changes as ch
from shopvalue.operators import monthly as mo
from shopvalue.operators import quality as qu
from shopvalue.operators.ranking import exact_quantiles
from shopvalue.operators.transactions import transaction_base
from shopvalue.plans import incremental as inc
from shopvalue.plans.state import PartitionedState
from shopvalue.plans.store import TableStore
from shopvalue.streaming import jobs as sj
from tests.conftest import assert_same_rows, data_dir, spark_rows
from tests.events_factory import event, frame

ROWS = T.StructType([T.StructField("part", T.StringType()), T.StructField("n", T.LongType())])


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_an_update_that_stops_half_way_leaves_the_state_whole(spark):
    state = PartitionedState(spark, _folder(), ROWS, "part")
    assert state.read().count() == 0 and state.last_batch() == -1
    state.replace(spark.createDataFrame([("a", 1), ("b", 2)], ROWS), ["a", "b"], batch=0)
    before = state.read()
    # Rows written by an update that never came to its last step.
    spark.createDataFrame([("a", 9)], ROWS).write.partitionBy("part").parquet(os.path.join(state.root, "rows", "update=u0"))
    assert sorted(map(tuple, state.read().collect())) == [("a", 1), ("b", 2)]
    state.replace(spark.createDataFrame([("a", 3)], ROWS), ["a", "b"], batch=1)
    assert list(map(tuple, state.read().collect())) == [("a", 3)]
    assert before.count() == 2 and state.last_batch() == 1


def test_every_merged_shard_is_recorded(spark):
    folder = _folder()
    events = frame(spark, [event("purchase", "20240110", user_id="a", tid="t1", revenue=5.0), event(day="20240111")])
    merge = lambda rows: inc.merge_shards(spark, rows, f"{folder}/state", f"{folder}/log").count()
    assert (merge(events), merge(events)) == (2, 0)
    later = frame(spark, [event("purchase", "20240112", user_id="a", tid="t1", revenue=7.0, offset=9)])
    assert merge(later) == 1  # a copy sent again moves its order to another day
    (row,) = inc.transaction_base_from_state(spark, f"{folder}/state").collect()
    assert row["gross_revenue_local"] == 7.0 and str(row["event_date"]) == "2024-01-12"


@pytest.mark.parametrize("by_folder", [True, False])
def test_a_merge_skips_the_files_of_other_days(spark, by_folder):
    path = f"{_folder()}/export"
    rows = frame(spark, [event("purchase", f"202401{day}", user_id="a", tid=f"t{day}") for day in range(10, 16)])
    if by_folder:
        rows.write.partitionBy("source_table").parquet(path)
    else:
        rows.repartitionByRange(6, "source_table").write.parquet(path)
    names = ["events_20240112", "events_20240114"]
    shards = spark.createDataFrame([(n,) for n in names], "source_table string")
    found = inc.rows_of_shards(spark.read.parquet(path), shards)
    assert sorted(r["source_table"] for r in found.collect()) == names
    plan = found._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    filters = scan.split("PartitionFilters: [" if by_folder else "PushedFilters: [")[1].split("]")[0]
    assert "source_table" in filters and "events_20240112" in filters
    assert inc.rows_of_shards(spark.read.parquet(path), shards.limit(0)).count() == 0


def test_a_merge_of_repeated_and_empty_rows(spark):
    folder = _folder()
    sale = event("purchase", "20240110", user_id="a", tid="t1", revenue=5.0)
    nobody = {**event("refund", "20240112", pseudo=None, currency=None), "ecommerce": None, "event_timestamp": None}
    rows = [sale, sale, nobody, nobody, event("purchase", shard="events_intraday_20240113", tid="t2"),
            {**event("purchase", tid="t3"), "source_table": None}]
    merge = lambda some: inc.merge_shards(spark, frame(spark, some), f"{folder}/state", f"{folder}/log")
    assert merge([]).count() == 0
    assert sorted(r[0] for r in merge(rows).collect()) == ["events_20240110", "events_20240112"]
    late = event("purchase", "20240111", user_id="b", tid="t4", revenue=7.0)  # a day between merged ones
    assert [r[0] for r in merge([*rows, late]).collect()] == ["events_20240111"]
    columns = ["event_name", "user_id", "source_transaction_id", "gross_revenue_local"]
    got = spark_rows(inc.transaction_base_from_state(spark, f"{folder}/state"), columns)
    want = spark_rows(transaction_base(frame(spark, [*rows, late])), columns)
    assert_same_rows(got, want, columns)
    assert len(got) == 3


def test_refreshed_months_equal_a_full_rebuild(spark):
    buy = lambda day, user, **more: event("purchase", day, user_id=user, tid=f"{user}{day}", revenue=5.0, revenue_usd=6.0, **more)
    old = frame(spark, [buy("20240310", "a"), buy("20240510", "b"), event(day="20240110")])
    new = frame(spark, [buy("20240111", "a"), buy("20240511", "c", currency="USD")])  # first purchase, second currency
    every, catalog = old.unionByName(new), jobs.metric_catalog(spark, data_dir("sf0.001"))
    store = TableStore(spark, _folder())
    store.write("data_quality", qu.data_quality(transaction_base(old)), "old")
    store.write("monthly_metrics", mo.monthly_metrics_from_events(old), "old", ("month",))
    inc.refresh_monthly_tables(spark, store, every, new, catalog, "new")
    want = mo.monthly_metrics_from_events(every)
    assert_same_rows(spark_rows(store.read("monthly_metrics"), want.columns), spark_rows(want), want.columns)
    changes = ch.monthly_metric_changes(ch.metric_long(want, catalog, qu.data_quality(transaction_base(every))))
    assert_same_rows(spark_rows(store.read("monthly_metric_changes"), changes.columns), spark_rows(changes), changes.columns)


def test_a_refresh_reads_the_history_twice(spark):
    old = frame(spark, [event("purchase", "20240310", user_id="a", tid="t1", revenue=5.0), event(day="20240110")])
    new = frame(spark, [event("purchase", "20240111", user_id="a", tid="t2", revenue=5.0)])
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    store = TableStore(spark, _folder())
    store.write("monthly_metrics", mo.monthly_metrics_from_events(old), "old", ("month",))
    every = old.unionByName(new)
    inc.refresh_monthly_tables(spark, store, every.mapInArrow(counted, every.schema), new,
                               jobs.metric_catalog(spark, data_dir("sf0.001")), "new")
    assert read.value == 2 * every.count()  # once for purchases and refunds, once for traffic


@pytest.mark.parametrize("name", ["customer_summary", "data_quality", "monthly_commerce"])
def test_streamed_tables_equal_their_batch_form(spark, name):
    source = data_dir("sf0.001")
    got = getattr(sj, f"{name}_job")(spark, source)
    assert_same_rows(spark_rows(got), spark_rows(getattr(jobs, name)(spark, source), got.columns), got.columns)


def test_quantiles_when_most_rows_share_a_value(spark):
    values = [1.0] * 3 + [5.0] * 95 + [7.0, 9.0, None]
    got = exact_quantiles(spark.createDataFrame([(v,) for v in values], "v double"), "v", [1, 3, 4, 98, 99, 100])
    assert dict(map(tuple, got.collect())) == {1: 1.0, 3: 1.0, 4: 5.0, 98: 5.0, 99: 7.0, 100: 9.0}


def test_the_scan_estimate_reads_no_events(spark):
    estimate = jobs.scan_estimate(spark, data_dir("sf0.001"))
    assert "FileScan parquet" not in estimate._jdf.queryExecution().executedPlan().toString()
    rows = {r["step"]: r for r in estimate.collect()}
    assert rows["total"]["column_bytes"] == rows["transaction_base"]["column_bytes"] + rows["monthly_metrics"]["column_bytes"]
    assert 0 < rows["transaction_base"]["column_bytes"] <= rows["transaction_base"]["file_bytes"]
