"""Settled orders equal a plain count over all rows, whether the shards come at once or a few at a time."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from shopvalue.streaming.settlement import OrderSettlement, streaming_order_settlement
from tests.events_factory import event, frame

FIRST = dt.date(2024, 1, 1)


def _made_up_events():
    """Invented orders: refunds before, within and after their period, re-sent copies, and ids that return."""
    r = random.Random(3)
    rows = [event("page_view", day=f"{FIRST + dt.timedelta(d):%Y%m%d}") for d in range(0, 150, 5)]
    for k in range(60):
        start = r.randrange(0, 120)
        for n in range(r.randrange(1, 4)):
            day = f"{FIRST + dt.timedelta(min(149, start + r.choice([0, 0, 1, 70]))):%Y%m%d}"
            rows.append(event("purchase", day=day, user_id=f"u{k}", tid=f"t{k}", revenue_usd=10.0 + n, offset=n, seconds=n))
        for n in range(r.randrange(0, 4)):
            day = f"{FIRST + dt.timedelta(min(149, max(0, start + r.choice([-5, -3, -1, 0, 9, 60, 61, 75])))):%Y%m%d}"
            rows.append(event("refund", day=day, user_id=f"u{k}", tid=f"t{k}", refund_usd=1.0 + n, seconds=n))
    rows.append(event("refund", day="20240110", tid="no such order", refund_usd=5.0))
    rows.append(event("purchase", day="20240110", tid=None, revenue_usd=5.0))
    rows.append(event("purchase", day="20240110", tid="bad shard", revenue_usd=5.0, shard="events_20249999"))
    return rows


def _arrived(row):
    return dt.datetime.strptime(row["source_table"][-8:], "%Y%m%d").date()


def _plain(rows):
    by_id = defaultdict(list)
    rows = [x for x in rows if not x["source_table"].endswith("9999")]
    for x in rows:
        if x["event_name"] in ("purchase", "refund") and x["ecommerce"]["transaction_id"]:
            by_id[x["ecommerce"]["transaction_id"]].append(x)
    latest, out = max(map(_arrived, rows)), {}
    for tid, own in by_id.items():
        bought = [_arrived(x) for x in own if x["event_name"] == "purchase"]
        if not bought or min(bought) + dt.timedelta(60) >= latest:
            continue
        day = min(bought)
        own = [x for x in own if -3 <= (_arrived(x) - day).days <= 60]
        best = max((x for x in own if x["event_name"] == "purchase"),
                   key=lambda x: (x["event_server_timestamp_offset"], x["event_timestamp"]))
        refunds = {(x["event_timestamp"], x["ecommerce"]["refund_value_in_usd"]) for x in own if x["event_name"] == "refund"}
        gross, back = best["ecommerce"]["purchase_revenue_in_usd"], sum(v for _, v in refunds)
        out[tid] = (day, len(refunds), gross, back, gross - back)
    return out


def _found(orders):
    rows = [tuple(x) for x in orders.collect()]
    assert len({x[0] for x in rows}) == len(rows)
    return {x[0]: x[1:] for x in rows}


@pytest.mark.parametrize("parts", [1, 5])
def test_orders_settle_once_their_refund_period_is_over(spark, scratch_dir, parts):
    rows = sorted(_made_up_events(), key=lambda x: x["source_table"])
    shards = sorted({x["source_table"] for x in rows})
    arrivals, state = (os.path.join(scratch_dir, f"{name}-{parts}") for name in ("settlement-in", "settlement-state"))
    for k in range(parts):
        now = set(shards[len(shards) * k // parts:len(shards) * (k + 1) // parts])
        frame(spark, [x for x in rows if x["source_table"] in now]).coalesce(1).write.parquet(f"{arrivals}/part={k}")
        orders = streaming_order_settlement(spark, arrivals, state)  # each call restarts the stream
    want = _plain(rows)
    assert len(want) > 20 and _found(orders) == want

    job = OrderSettlement(spark, state)
    aside = job.set_aside()
    assert aside.where("source_transaction_id = 'no such order'").count() == 1
    # Nothing that is over stays in the state.
    oldest = job.rows.read(["open"]).selectExpr("min(coalesce(order_day, _arrived))").first()[0]
    assert oldest >= max(_arrived(x) for x in rows if not x["source_table"].endswith("9999")) - dt.timedelta(60)
