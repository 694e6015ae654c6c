"""Shared-device share per month, on hand-made rows."""

from __future__ import annotations

from shopvalue.operators import audits as au
from shopvalue.operators import monthly as mo

from tests.events_factory import event, frame


def test_device_is_shared_by_ids_over_the_whole_history(spark):
    rows = [
        # Made-up kiosk: two user ids, one in January and one in February.
        event("page_view", "20240110", pseudo="kiosk", user_id="a", session=1),
        event("page_view", "20240110", seconds=9, pseudo="kiosk", user_id="a", session=1),
        event("purchase", "20240111", pseudo="kiosk", user_id="a", session=2, tid="t1",
              revenue=5.0, revenue_usd=5.0),
        event("page_view", "20240212", pseudo="kiosk", user_id="b", session=3),
        # A personal device with one id, and one without any id.
        event("page_view", "20240110", pseudo="phone", user_id="c", session=1),
        event("purchase", "20240110", seconds=4, pseudo="phone", user_id="c", session=1, tid="t2",
              revenue=9.0, revenue_usd=9.0),
        event("page_view", "20240213", pseudo="laptop", session=5),
        event("page_view", "20240213", pseudo=None, session=None),
    ]
    sessions = mo.session_frame(frame(spark, rows))
    got = {str(r.month): r for r in au.kiosk_device_share(sessions, mo.kept_commerce(sessions)).collect()}
    jan, feb = got["2024-01-01"], got["2024-02-01"]
    assert (jan.devices, jan.shared_devices, jan.events, jan.shared_device_events) == (2, 1, 5, 3)
    assert (jan.sessions, jan.shared_device_sessions) == (3, 2)
    assert (jan.orders, jan.shared_device_orders, jan.order_share) == (2, 1, 0.5)
    # The device without an id counts in February's events but is not a device.
    assert (feb.devices, feb.shared_devices, feb.events, feb.shared_device_events) == (2, 1, 3, 1)
    assert feb.orders == 0 and feb.order_share is None
