"""Builds small export frames by hand for the unit tests.

All rows made here are made up for the tests: ids, amounts and dates are
invented to hit one rule each.
"""

from __future__ import annotations

import datetime as dt

from shopvalue.schema import EXPORT_EVENTS

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def micros(day: str, seconds: int = 0) -> int:
    d = dt.datetime.strptime(day, "%Y%m%d").replace(tzinfo=dt.timezone.utc)
    return int((d - _EPOCH).total_seconds() + seconds) * 1_000_000


def param(key, string=None, integer=None, double=None):
    return {"key": key, "value": {"string_value": string, "int_value": integer, "double_value": double}}


def event(name="page_view", day="20240110", seconds=0, user_id=None, pseudo="dev1", tid=None,
          revenue=None, revenue_usd=None, refund=None, refund_usd=None, quantity=None, offset=None,
          bundle=1, active=None, params=None, shard=None, currency="EUR", session=1, engaged=None,
          event_date=None):
    ps = list(params or [])
    if currency is not None and name in ("purchase", "refund"):
        ps.append(param("currency", string=currency))
    if session is not None:
        ps.append(param("ga_session_id", integer=session))
    if engaged is not None:
        ps.append(engaged)
    commerce = None
    if name in ("purchase", "refund") or tid is not None:
        commerce = {"transaction_id": tid, "purchase_revenue": revenue, "purchase_revenue_in_usd": revenue_usd,
                    "refund_value": refund, "refund_value_in_usd": refund_usd, "total_item_quantity": quantity}
    return {
        "event_date": event_date if event_date is not None else day,
        "event_timestamp": micros(day, seconds), "event_name": name, "event_params": ps,
        "user_id": user_id, "user_pseudo_id": pseudo, "is_active_user": active,
        "event_bundle_sequence_id": bundle, "event_server_timestamp_offset": offset,
        "platform": "WEB", "ecommerce": commerce, "source_table": shard or f"events_{day}",
    }


def frame(spark, rows):
    return spark.createDataFrame(rows, EXPORT_EVENTS)
