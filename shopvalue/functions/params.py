"""Lookup of a key in the repeated ``event_params`` list.

The first entry whose key equals the wanted key wins; later entries with the
same key are ignored, and a NULL or empty list gives NULL.  The lookup is a
higher-order ``filter`` plus ``get(…, 0)`` on the row itself: no explode, no
join, no shuffle.  When several keys are read from one row, ``wanted_params``
first narrows the list to those keys in one pass (order kept), and the
per-key lookups then run over that short list.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wanted_params(keys: tuple[str, ...], params: str = "event_params") -> Column:
    """The entries whose key is one of ``keys``, in list order."""
    return F.filter(F.col(params), lambda p: p["key"].isin(*keys))


def param_value(key: str, params: str = "event_params") -> Column:
    """The ``value`` struct of the first entry with this key."""
    return F.get(F.filter(F.col(params), lambda p: p["key"] == F.lit(key)), F.lit(0))["value"]


def text_of(v: Column) -> Column:
    """String value, else the integer value as decimal text, else the double as text."""
    return F.coalesce(v["string_value"], v["int_value"].cast("string"),
                      v["double_value"].cast("string"))


def int_or_text(v: Column) -> Column:
    """Integer value, else the string value read as a base-10 integer (NULL if unreadable)."""
    return F.coalesce(v["int_value"], v["string_value"].try_cast("bigint"))


def param_text(key: str, params: str = "event_params") -> Column:
    return text_of(param_value(key, params))


def param_int(key: str, params: str = "event_params") -> Column:
    """Integer value only; a text-only entry gives NULL."""
    return param_value(key, params)["int_value"]


def param_int_or_text(key: str, params: str = "event_params") -> Column:
    return int_or_text(param_value(key, params))
