"""Rules of the commerce base, customer value and monthly KPIs on hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopvalue.operators import customers as cu
from shopvalue.operators import distribution as di
from shopvalue.operators import monthly as mo
from shopvalue.operators import quality as qu
from shopvalue.operators.transactions import transaction_base

from tests.events_factory import event, frame, param


def base(spark, rows):
    return transaction_base(frame(spark, rows))


def test_value_is_purchases_minus_refunds(spark):
    rows = [event("purchase", "20240101", user_id="u1", tid="T1", revenue=900.0, revenue_usd=450.0),
            event("purchase", "20240105", user_id="u1", tid="T2", revenue=600.0, revenue_usd=300.0),
            event("refund", "20240107", user_id="u1", tid="T1", refund=200.0, refund_usd=100.0)]
    c = cu.customer_summary(base(spark, rows)).collect()
    assert len(c) == 1
    assert c[0]["net_revenue_local"] == 1300.0 and c[0]["order_count"] == 2 and c[0]["repeat_customer"]
    assert c[0]["days_since_last_purchase"] == 2 and c[0]["purchase_span_days"] == 4


def test_larger_offset_survives(spark):
    rows = [event("purchase", user_id="u1", tid="T1", revenue=10.0, offset=0),
            event("purchase", user_id="u1", tid="T1", revenue=12.0, offset=500, bundle=2)]
    got = base(spark, rows).collect()
    assert [r["gross_revenue_local"] for r in got] == [12.0]


def test_tie_has_one_survivor_whatever_the_order(spark):
    a = event("purchase", user_id="u1", tid="T1", revenue=10.0, offset=5, bundle=1)
    b = event("purchase", user_id="u1", tid="T1", revenue=11.0, offset=5, bundle=1)
    first = base(spark, [a, b]).collect()
    second = base(spark, [b, a]).collect()
    assert len(first) == 1 and first == second


def test_partial_refunds_stay_separate(spark):
    rows = [event("refund", seconds=0, user_id="u1", tid="T1", refund=5.0),
            event("refund", seconds=60, user_id="u1", tid="T1", refund=5.0),
            event("refund", seconds=0, user_id="u1", tid="T1", refund=7.0, refund_usd=3.0)]
    assert base(spark, rows).count() == 3


def test_same_id_with_and_without_user_is_two_orders(spark):
    rows = [event("purchase", user_id="u1", pseudo="dev9", tid="T1", revenue=1.0),
            event("purchase", user_id=None, pseudo="dev9", tid="T1", revenue=1.0)]
    assert base(spark, rows).count() == 2


@pytest.mark.parametrize("raw", ["  ", "\t", " ", ""])
def test_blank_transaction_id_is_missing(spark, raw):
    rows = [event("purchase", user_id="u1", tid=raw, revenue=1.0)]
    row = base(spark, rows).collect()[0]
    assert row["source_transaction_id"] is None and row["transaction_id_missing"]


def test_padded_transaction_id_is_trimmed(spark):
    rows = [event("purchase", user_id="u1", tid=" T1 ", revenue=1.0),
            event("purchase", user_id="u1", tid="T1", revenue=1.0, offset=9)]
    got = base(spark, rows).collect()
    assert len(got) == 1 and got[0]["source_transaction_id"] == "T1"


def test_empty_user_id_is_a_customer_and_refund_only_users_are_not(spark):
    rows = [event("purchase", user_id="", tid="T1", revenue=5.0),
            event("refund", user_id="u2", tid="T9", refund=3.0),
            event("refund", user_id=None, pseudo="dev3", tid="T8", refund=4.0)]
    tx = base(spark, rows)
    customers = cu.customer_summary(tx).collect()
    assert [r["user_id"] for r in customers] == [""]
    assert customers[0]["net_revenue_local"] == 5.0


def test_currency_first_entry_and_exact_text(spark):
    rows = [event("purchase", user_id="u1", tid="T1", revenue=1.0, currency=None,
                  params=[param("currency", string="try"), param("currency", string="EUR")]),
            event("purchase", user_id="u1", tid="T2", revenue=1.0, currency="TRY"),
            event("purchase", user_id="u1", tid="T3", revenue=1.0, currency=None,
                  params=[param("currency", integer=978)])]
    q = qu.data_quality(base(spark, rows)).collect()[0]
    assert q["distinct_purchase_currencies"] == 3
    assert q["purchase_currencies"] == ["978", "TRY", "try"]


def test_two_basis_rules_disagree_without_usd(spark):
    rows = [event("purchase", user_id="u1", tid="T1", revenue=None, currency="EUR"),
            event("purchase", user_id="u2", tid="T2", revenue=None, currency="GBP")]
    r = qu.reporting_basis(qu.data_quality(base(spark, rows))).collect()[0]
    assert (r["table_basis"], r["report_basis"], r["bases_differ"]) == ("usd", "local", True)
    assert r["report_currency"] == "EUR"


def test_invalid_event_date(spark):
    rows = [event("purchase", user_id="u1", tid="T1", revenue=1.0, event_date="00000000")]
    assert base(spark, rows).collect()[0]["event_date"] is None
    assert mo.monthly_traffic(mo.session_frame(frame(spark, rows))).count() == 0


def test_only_daily_shards_are_read(spark):
    rows = [event("purchase", user_id="u1", tid="T1", revenue=1.0, shard="events_20240110"),
            event("purchase", user_id="u1", tid="T2", revenue=1.0, shard="events_intraday_20240110"),
            event("purchase", user_id="u1", tid="T3", revenue=1.0, shard="events_backup_20240110")]
    assert [r["source_transaction_id"] for r in base(spark, rows).collect()] == ["T1"]


def test_session_engaged_forms(spark):
    forms = [param("session_engaged", integer=1), param("session_engaged", string="1"),
             param("session_engaged", string="x"), param("session_engaged", string="true"), None]
    rows = [event("page_view", seconds=i, session=i + 1, engaged=f) for i, f in enumerate(forms)]
    got = mo.session_events(frame(spark, rows)).orderBy("ga_session_id").collect()
    assert [r["session_engaged"] for r in got] == [True, True, False, False, False]


def test_month_without_sessions_has_null_engagement(spark):
    rows = [event("page_view", session=None)]
    traffic = mo.monthly_traffic(mo.session_frame(frame(spark, rows)))
    rates = traffic.select(*mo.audience_rate_columns()).collect()[0]
    assert rates["engagement_rate"] is None and rates["bounce_rate"] is None


def test_kept_copy_counts_in_its_own_month(spark):
    rows = [event("purchase", "20240131", user_id="u1", tid="T1", revenue=5.0, offset=0),
            event("purchase", "20240201", user_id="u1", tid="T1", revenue=6.0, offset=100, bundle=2)]
    kept = mo.kept_commerce(mo.session_frame(frame(spark, rows)))
    monthly = {str(r["month"]): r["orders"] for r in mo.monthly_commerce(kept).collect()}
    assert monthly == {"2024-02-01": 1}


def test_fewer_customers_than_buckets(spark):
    rows = [event("purchase", user_id=f"u{i}", tid=f"T{i}", revenue=float(10 * i), revenue_usd=float(i))
            for i in range(1, 8)]
    tx = base(spark, rows)
    ranked = di.ranked_customers(cu.customer_summary(tx), qu.data_quality(tx))
    deciles = di.decile_summary(ranked).collect()
    assert [r["customers"] for r in deciles] == [1] * 7
    assert di.percentile_distribution(ranked).count() == 7
    top = ranked.orderBy("value_rank").first()
    assert top["user_id"] == "u7" and top["ltv_decile"] == 1


def test_all_negative_values_give_null_shares_and_flat_curve(spark):
    rows = [event("refund", user_id="u1", tid="T1", refund=50.0, refund_usd=25.0),
            event("purchase", user_id="u1", tid="T2", revenue=10.0, revenue_usd=5.0)]
    tx = base(spark, rows)
    quality = qu.data_quality(tx)
    ranked = di.ranked_customers(cu.customer_summary(tx), quality)
    assert di.decile_summary(ranked).first()["positive_revenue_share_local"] is None
    curve = di.concentration_curve(di.percentile_distribution(ranked), quality).collect()
    assert [r["revenue_share"] for r in curve] == [0.0, 0.0]
