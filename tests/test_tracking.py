from shopvalue.operators.monthly import session_frame
from shopvalue.operators.tracking import tracking_break_alerts
from tests.events_factory import event, frame


def test_a_break_and_a_double_load_are_found(spark):
    # Made-up traffic: 24 views a day, none on day 30, over twice as many on day 31; scrolls are too few to judge.
    views = [24] * 29 + [0, 49]
    rows = [event(day=f"202401{d:02d}", seconds=k) for d, n in enumerate(views, 1) for k in range(n)]
    rows += [event("scroll", day=f"202401{d:02d}") for d in range(1, 32, 2)] + [event("scroll", day="20240130")]
    got = {(r["event_day"].day, r["event_name"]): (r["events"], r["expected_events"], r["status"])
           for r in tracking_break_alerts(session_frame(frame(spark, rows))).collect()}
    assert {k: v for k, v in got.items() if k[1] == "page_view"} == {
        (29, "page_view"): (24, 24, "normal"), (30, "page_view"): (0, 24, "broken"), (31, "page_view"): (49, 24, "doubled")}
    assert len(got) == 6 and {v[2] for k, v in got.items() if k[1] == "scroll"} == {"normal"}
