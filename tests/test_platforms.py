"""Per-platform monthly breakdown, on hand-made rows."""

from __future__ import annotations

from shopvalue.operators import monthly as mo

from tests.events_factory import event, frame


def _on(platform, row):
    row["platform"] = platform
    return row


def test_user_on_two_platforms_counts_on_each_and_shares_add_up(spark):
    rows = [
        _on("WEB", event("page_view", "20240105", pseudo="d1", user_id="a", session=1, active=True)),
        _on("IOS", event("page_view", "20240106", pseudo="d2", user_id="a", session=7, active=True)),
        _on("IOS", event("purchase", "20240106", seconds=3, pseudo="d2", user_id="a", session=7,
                         tid="t1", revenue=30.0, revenue_usd=33.0)),
        # The same order sent twice from the app is one order.
        _on("IOS", event("purchase", "20240106", seconds=3, pseudo="d2", user_id="a", session=7,
                         tid="t1", revenue=30.0, revenue_usd=33.0)),
        _on("WEB", event("page_view", "20240107", pseudo="d3", session=2)),
        _on(None, event("page_view", "20240108", pseudo="d4", session=3)),
    ]
    sessions = mo.session_frame(frame(spark, rows))
    got = {r.platform: r for r in mo.platform_breakdown(sessions, mo.kept_commerce(sessions)).collect()}
    assert set(got) == {"WEB", "IOS", mo.UNKNOWN_PLATFORM}
    assert (got["WEB"].users, got["IOS"].users) == (2, 1)
    assert (got["WEB"].events, got["IOS"].events) == (2, 3)
    assert got["IOS"].orders == 1 and got["IOS"].purchasers == 1 and got["WEB"].orders == 0
    assert got["IOS"].net_revenue_usd == 33.0 and got["IOS"].order_share == 1.0
    assert abs(sum(r.event_share for r in got.values()) - 1.0) < 1e-12
    assert got["WEB"].net_revenue_share_local == 0.0
