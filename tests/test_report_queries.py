"""Report cards, findings and order tables of a small shop, worked out by hand."""

from __future__ import annotations

import os
import tempfile

import pytest

from shopvalue import jobs
from shopvalue.sources.export import read_metric_catalog
from tests.conftest import data_dir
from tests.events_factory import event, frame


@pytest.fixture(scope="module")
def shop(spark):
    """Made-up events: two customers, one refund and one order without login."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    frame(spark, [
        event("purchase", "20240110", user_id="a", tid="t1", revenue=100.0, revenue_usd=110.0),
        event("purchase", "20240205", user_id="a", tid="t2", revenue=50.0, revenue_usd=55.0),
        event("purchase", "20240206", user_id="b", pseudo="dev2", tid="t3", revenue=30.0, revenue_usd=33.0),
        event("refund", "20240207", user_id="b", pseudo="dev2", tid="t3", refund=10.0, refund_usd=11.0),
        event("purchase", "20240208", pseudo="dev3", tid="t4", revenue=20.0, revenue_usd=22.0),
        # The same order sent again by an intraday table, which daily jobs leave out.
        event("purchase", "20240208", pseudo="dev3", tid="t5", revenue=7.0, revenue_usd=8.0,
              shard="events_intraday_20240208"),
    ]).write.parquet(os.path.join(folder, "export_events.parquet"))
    catalog = read_metric_catalog(spark, os.path.join(data_dir("sf0.001"), "metric_catalog.parquet"))
    catalog.write.parquet(os.path.join(folder, "metric_catalog.parquet"))
    return folder


def _column(df, name, order="display_order"):
    return [r[name] for r in df.orderBy(order).collect()]


def test_headline(spark, shop):
    assert _column(jobs.report_headline(spark, shop), "display") == [
        "2", "3", "EUR 85.00", "EUR 20.00", "EUR 170.00", "50.0%", "1.50", "5.6%"]


def test_reporting_month(spark, shop):
    cards = jobs.report_month(spark, shop)
    assert {str(r["month"]) for r in cards.collect()} == {"2024-02-01"}
    assert _column(cards, "display") == [
        "0", "3", "3", "EUR 33.33", "EUR 0.00", "EUR 30.00", "EUR 30.00", "100.0%", "0.0%"]


def test_changes_need_complete_months(spark, shop):
    rows = {r["metric_name"]: r for r in jobs.report_changes(spark, shop).collect()}
    assert len(rows) == 26
    assert (rows["orders"]["value_display"], rows["orders"]["mom_change_display"]) == ("3", "-")


def test_findings(spark, shop):
    found = jobs.insights(spark, shop)
    assert _column(found, "code") == ["size", "mean_median", "repeat", "top_decile", "refunds", "concentrated"]
    assert _column(found, "text")[3] == "The top value decile holds 88.2% of positive net revenue."
    assert _column(found, "value")[5] == pytest.approx(4.25)


def test_quality_card(spark, shop):
    assert _column(jobs.quality_report(spark, shop), "display") == [
        "2024-01-10", "2024-02-08", "4", "1", "75.0%", "100.0%", "100.0%"]


def test_exact_quantiles(spark, shop):
    row = jobs.overall_summary_exact(spark, shop).first()
    assert (row["median_ltv_local"], row["p75_ltv_local"], row["average_ltv_local"]) == (20.0, 150.0, 85.0)


def test_order_ladder(spark, shop):
    assert [tuple(r) for r in jobs.repeat_order_ladder(spark, shop).orderBy("order_number").collect()] == [
        (1, 2, 1, 0.5, 26.0, 71.5), (2, 1, 0, 0.0, None, 55.0)]


def test_refund_ledger(spark, shop):
    rows = {r["source_transaction_id"]: r for r in jobs.order_refund_ledger(spark, shop).collect()}
    assert sorted(rows) == ["t1", "t2", "t3", "t4"]
    assert (rows["t3"]["refund_rows"], rows["t3"]["days_to_first_refund"], rows["t3"]["net_revenue_local"]) == (1, 1, 20.0)


def test_revenue_bridge(spark, shop):
    rows = jobs.revenue_bridge(spark, shop).orderBy("line_number").collect()
    assert [(r["events"], r["amount_local"]) for r in rows] == [
        (4, 200.0), (0, 0.0), (1, -10.0), (1, -20.0), (0, 0.0), (0, 0.0), (4, 170.0)]
