"""Ordered funnels, month-end figures, linked devices and order sources on hand-made rows."""

from __future__ import annotations

import datetime as dt
import random
from shopvalue.operators.attribution import first_order_source_value, session_sources, transactions_with_sessions, url_host
from shopvalue.operators.funnel import session_walks
from shopvalue.operators.monthly import FUNNEL_STEPS, kept_commerce, session_frame
from shopvalue.operators.restatement import month_close_restatement
from shopvalue.operators.subtotals import revenue_subtotals

from shopvalue.plans.sessions import with_inferred_sessions

from tests.events_factory import event, frame, micros, param


def _in_order(events):
    """Times at which a session's (time, name) events reach the steps."""
    times, after = [], -1
    for step in FUNNEL_STEPS:
        later = [t for t, name in events if name == step and t >= after]
        if not later:
            break
        after = min(later)
        times.append(after)
    return times


def test_steps_count_in_order_over_hours_and_equal_times(spark):
    rng = random.Random(1)
    sessions = [[(rng.choice((0, 5, 5, 3599, 3600, 7300, 90_000)), rng.choice((*FUNNEL_STEPS, *FUNNEL_STEPS, "page_view")))
                 for _ in range(rng.randint(1, 9))] for _ in range(300)]
    rows = [event(name=name, seconds=t, session=k, tid=None) for k, events in enumerate(sessions) for t, name in events]
    got = sorted(tuple(t - micros("20240110") for t in r.times) for r in session_walks(session_frame(frame(spark, rows + rows[:50]))).collect())
    assert got == sorted(tuple(t * 1_000_000 for t in _in_order(events)) for events in sessions)


def test_an_order_that_a_late_copy_moves_to_the_next_month(spark):
    first = dict(name="purchase", day="20240131", tid="o1", revenue_usd=10.0, offset=1)
    rows = [event(**first), event(**first, shard="events_20240202"),
            event(**{**first, "offset": 2, "revenue_usd": 12.0, "day": "20240201"}, shard="events_20240203"),
            event(name="refund", day="20240120", tid="o1", refund_usd=3.0, shard="events_20240205"),
            event(name="purchase", day="20240120", tid="o2", revenue_usd=5.0, shard="events_20249999")]
    got = {r.month: tuple(r)[1:] for r in month_close_restatement(session_frame(frame(spark, rows))).collect()}
    assert got == {dt.date(2024, 1, 1): (1, 4, 1, 1, 0, 1, 10.0, 2.0), dt.date(2024, 2, 1): (1, 1, 1, 1, 0, 0, 12.0, 12.0)}


def test_source_of_the_first_order(spark):
    def visit(seconds, url, session):
        return event(seconds=seconds, session=session, params=[param("page_referrer", string=url)])

    order = dict(name="purchase", revenue=1.0, revenue_usd=2.0)
    rows = [visit(5, "https://B.test/x", 1), visit(5, "https://a.test?q", 1), visit(1, "no host", 1), visit(2, "x:///p", 1),
            event(**order, seconds=9, session=1, user_id="u1", tid="1"), visit(1, "https://late.test", 2),
            event(**order, seconds=20, session=2, user_id="u1", tid="2"), event(**order, session=None, user_id="u2", tid="3")]
    events = frame(spark, rows)
    got = first_order_source_value(transactions_with_sessions(events), session_sources(events)).collect()
    assert [tuple(r) for r in got] == [(None, 1, 0, 1, 1.0, 2.0, 2.0), ("a.test", 1, 1, 2, 2.0, 4.0, 4.0)]
    urls = spark.createDataFrame([("a://B.c:8/d",), ("a://",), ("a//b",), (None,), ("q://x#y://z",)], "u string")
    assert [r[0] for r in urls.select(url_host(urls.u)).collect()] == ["b.c:8", None, None, None, "x"]


def test_a_buyer_counts_once_at_every_level(spark):
    rows = [event(name="purchase", day=day, tid=f"{day}{c}", revenue=1.0, revenue_usd=1.0, currency=c, user_id="u1")
            for day in ("20240110", "20240210") for c in ("EUR", "USD", None)]
    got = revenue_subtotals(kept_commerce(session_frame(frame(spark, rows)))).collect()
    assert len(got) == (2 + 1) * (1 + 1) * (3 + 1) and {r.purchasers for r in got} == {1}
    total = [r for r in got if r.all_months and r.all_platforms and r.all_currencies]
    assert [(r.orders, r.net_revenue_local, r.net_revenue_usd) for r in total] == [(6, None, 6.0)]
    unknown = [r for r in got if r.currency is None and not r.all_currencies and r.all_months and r.all_platforms]
    assert [(r.orders, r.net_revenue_local) for r in unknown] == [(2, 2.0)]


def _final_sessions(events):
    """(time, final session) of one device's (time, session) events; a number stands for an inferred session."""
    events, visits = sorted(events, key=lambda e: e[0]), []
    for e in events:
        if not visits or e[0] - visits[-1][-1][0] > 1800:
            visits.append([])
        visits[-1].append(e)
    out = []
    for n, visit in enumerate(visits):
        keyed = [e for e in visit if e[1] is not None]
        for t, key in visit:
            before = min(((-a, str(k)) for a, k in keyed if a <= t), default=None)
            after = min(((a, str(k)) for a, k in keyed if a > t), default=None)
            taken = str(key) if key is not None else (before or after or (0, f"new {n}"))[1]
            out.append((t, taken))
    return out


def test_visits_over_midnight_are_one_session(spark):
    rng = random.Random(7)
    rows, want = [], []
    for device in range(60):
        t, events = rng.randrange(80_000), []
        for _ in range(rng.randint(1, 40)):
            t += rng.choice((0, 900, 1799, 1800, 1801, 1801, 40_000) if device % 2 else (1500, 1800))
            events.append((t, rng.choice((None, None, None, 11, 12, 9) if device % 3 else (None,))))
        rows += [event(seconds=t, session=s, pseudo=f"d{device}") for t, s in events]
        want += [(f"d{device}", t, s) for t, s in _final_sessions(events)]
    got = with_inferred_sessions(session_frame(frame(spark, rows))).collect()
    names: dict = {}
    for r in got:  # inferred sessions are numbered in the order of their start
        if r.inferred:
            names.setdefault(r.user_pseudo_id, set()).add(int(r.final_session.split("~")[1]))
    plain = sorted((r.user_pseudo_id, (r.event_timestamp - micros("20240110")) // 1_000_000,
                    "new" if r.inferred else r.final_session.split("-")[1]) for r in got)
    assert plain == sorted((d, t, s.split(" ")[0]) for d, t, s in want)
    made = {d: len({s for e, _, s in want if e == d and s.startswith("new")}) for d, _, _ in want}
    assert {d: len(starts) for d, starts in names.items()} == {d: n for d, n in made.items() if n}
