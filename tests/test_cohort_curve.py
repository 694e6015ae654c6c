"""The cohort curve at equal age, on hand-made rows."""

from __future__ import annotations

from shopvalue.operators import cohorts as co
from shopvalue.operators import quality as qu
from shopvalue.operators import customers as cu
from shopvalue.operators.transactions import transaction_base

from tests.events_factory import event, frame


def _curve(spark, rows):
    base = transaction_base(frame(spark, rows))
    out = co.cohort_retention_curve(base).orderBy("cohort_month", "months_since_first_purchase")
    return base, out.collect()


def test_return_age_activity_and_cumulative_value(spark):
    rows = [
        # a: buys in January and again in March; b: buys twice in January only.
        event("purchase", "20240105", user_id="a", pseudo="d1", tid="t1", revenue=10.0, revenue_usd=11.0),
        event("purchase", "20240320", user_id="a", pseudo="d1", tid="t2", revenue=5.0, revenue_usd=6.0),
        event("purchase", "20240110", user_id="b", pseudo="d2", tid="t3", revenue=7.0, revenue_usd=8.0),
        event("purchase", "20240111", user_id="b", pseudo="d2", tid="t4", revenue=3.0, revenue_usd=3.0),
        # c: a refund in December before the first purchase in February.
        event("refund", "20231215", seconds=5, user_id="c", pseudo="d3", tid="t9", refund=2.0, refund_usd=2.0),
        event("purchase", "20240201", user_id="c", pseudo="d3", tid="t5", revenue=20.0, revenue_usd=21.0),
        # an unidentified buyer and an undated purchase are not customers here.
        event("purchase", "20240401", user_id=None, pseudo="d4", tid="t6", revenue=50.0, revenue_usd=50.0),
        event("purchase", "20240105", user_id="e", pseudo="d5", tid="t7", revenue=9.0, revenue_usd=9.0,
              event_date="2024-01-05"),
    ]
    base, got = _curve(spark, rows)
    jan = [r for r in got if str(r.cohort_month) == "2024-01-01"]
    feb = [r for r in got if str(r.cohort_month) == "2024-02-01"]
    # The latest month of the base is April (the unidentified purchase), so
    # January runs to age 3 and February to age 2.
    assert [r.months_since_first_purchase for r in jan] == [0, 1, 2, 3]
    assert [r.months_since_first_purchase for r in feb] == [0, 1, 2]
    assert {r.cohort_customers for r in jan} == {2}
    assert [r.active_customers for r in jan] == [2, 0, 1, 0]
    assert [r.returned_customers for r in jan] == [0, 0, 1, 1]
    assert [r.cumulative_net_revenue_local for r in jan] == [20.0, 20.0, 25.0, 25.0]
    assert jan[-1].cumulative_value_per_customer_usd == 14.0
    assert jan[-1].is_latest_month and not jan[0].is_latest_month
    # The earlier refund counts at age 0.
    assert feb[0].net_revenue_local == 18.0 and feb[0].returned_customers == 0
    summary = {r.user_id: r for r in cu.customer_summary(base).collect()}
    assert summary["c"].net_revenue_local == feb[-1].cumulative_net_revenue_local


def test_last_age_carries_the_cohort_value(spark):
    rows = []
    for i, day in enumerate(["20240103", "20240215", "20240216", "20240301", "20240302"]):
        user = f"u{i % 3}"
        rows.append(event("purchase", day, user_id=user, pseudo=f"p{i}", tid=f"o{i}",
                          revenue=float(i + 1), revenue_usd=float(2 * i + 1)))
    rows.append(event("refund", "20240305", seconds=1, user_id="u0", pseudo="p0", tid="o0",
                      refund=1.0, refund_usd=1.0))
    base, got = _curve(spark, rows)
    last = {}
    for r in got:
        last[r.cohort_month] = r
    cohorts = {r.cohort_month: r for r in co.cohort_summary(cu.customer_summary(base)).collect()}
    assert set(last) == set(cohorts)
    for month, row in last.items():
        assert row.cohort_customers == cohorts[month].cohort_size
        assert row.cumulative_net_revenue_local == cohorts[month].net_revenue_local
        assert row.cumulative_net_revenue_usd == cohorts[month].net_revenue_usd


def test_matrix_shows_only_fully_observed_ages(spark):
    rows = [
        event("purchase", "20240105", user_id="a", pseudo="d1", tid="t1", revenue=10.0, revenue_usd=11.0),
        event("purchase", "20240210", user_id="a", pseudo="d1", tid="t2", revenue=4.0, revenue_usd=5.0),
        event("purchase", "20240115", user_id="b", pseudo="d2", tid="t3", revenue=6.0, revenue_usd=7.0),
        event("purchase", "20240402", user_id="c", pseudo="d3", tid="t4", revenue=1.0, revenue_usd=1.0),
    ]
    base = transaction_base(frame(spark, rows))
    matrix = {str(r.cohort_month): r for r in
              co.cohort_ltv_matrix(co.cohort_retention_curve(base), qu.data_quality(base)).collect()}
    jan, apr = matrix["2024-01-01"], matrix["2024-04-01"]
    assert jan.metric_basis == "local" and jan.currency == "EUR"
    # April is the latest month: January is observed to age 2, April not at all.
    assert jan.observed_months == 2 and apr.observed_months is None
    assert (jan.ltv_m0, jan.ltv_m1, jan.ltv_m2, jan.ltv_m3) == (8.0, 10.0, 10.0, None)
    assert (jan.return_rate_m1, jan.return_rate_m3) == (0.5, None)
    assert apr.ltv_m0 is None and apr.cohort_customers == 1
