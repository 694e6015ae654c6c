"""Declared schema of the event export, and the check that a source carries it."""

from __future__ import annotations

from pyspark.sql import types as T

PARAM_VALUE = T.StructType([
    T.StructField("string_value", T.StringType()),
    T.StructField("int_value", T.LongType()),
    T.StructField("double_value", T.DoubleType()),
])

EVENT_PARAM = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", PARAM_VALUE),
])

ECOMMERCE = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("purchase_revenue", T.DoubleType()),
    T.StructField("purchase_revenue_in_usd", T.DoubleType()),
    T.StructField("refund_value", T.DoubleType()),
    T.StructField("refund_value_in_usd", T.DoubleType()),
    T.StructField("total_item_quantity", T.LongType()),
])

EXPORT_EVENTS = T.StructType([
    T.StructField("event_date", T.StringType()),
    T.StructField("event_timestamp", T.LongType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_params", T.ArrayType(EVENT_PARAM)),
    T.StructField("user_id", T.StringType()),
    T.StructField("user_pseudo_id", T.StringType()),
    T.StructField("is_active_user", T.BooleanType()),
    T.StructField("event_bundle_sequence_id", T.LongType()),
    T.StructField("event_server_timestamp_offset", T.LongType()),
    T.StructField("platform", T.StringType()),
    T.StructField("ecommerce", ECOMMERCE),
    T.StructField("source_table", T.StringType()),
])

# Fields the jobs select; a source lacking any of them is rejected.
REQUIRED_FIELDS = (
    "event_date", "event_timestamp", "event_name", "event_params", "user_id",
    "user_pseudo_id", "is_active_user", "event_bundle_sequence_id",
    "event_server_timestamp_offset", "ecommerce", "source_table",
)

SHARD_CATALOG = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("table_type", T.StringType()),
    T.StructField("creation_time", T.TimestampType()),
    T.StructField("last_modified_time", T.TimestampType()),
])

METRIC_CATALOG = T.StructType([
    T.StructField("metric_name", T.StringType()),
    T.StructField("display_order", T.IntegerType()),
    T.StructField("metric_group", T.StringType()),
    T.StructField("metric_label", T.StringType()),
    T.StructField("metric_unit", T.StringType()),
    T.StructField("basis_dependent", T.BooleanType()),
])


def _leaf_types(dtype: T.DataType, prefix: str = "") -> dict[str, T.DataType]:
    out: dict[str, T.DataType] = {}
    if isinstance(dtype, T.StructType):
        for field in dtype.fields:
            out.update(_leaf_types(field.dataType, f"{prefix}{field.name}."))
    elif isinstance(dtype, T.ArrayType):
        out.update(_leaf_types(dtype.elementType, f"{prefix}[]."))
    else:
        out[prefix.rstrip(".")] = dtype
    return out


_NUMERIC_WIDENING = {
    T.LongType(): (T.LongType(), T.IntegerType(), T.ShortType(), T.ByteType()),
    T.DoubleType(): (T.DoubleType(), T.FloatType(), T.LongType(), T.IntegerType()),
}


def missing_fields(found: T.StructType, declared: T.StructType = EXPORT_EVENTS,
                   required: tuple[str, ...] = REQUIRED_FIELDS) -> list[str]:
    """Required leaf fields that the found schema lacks or types incompatibly."""
    have = _leaf_types(found)
    want = _leaf_types(T.StructType([f for f in declared.fields if f.name in required]))
    problems = []
    for path, dtype in want.items():
        got = have.get(path)
        if got is None:
            problems.append(f"{path} (missing)")
        elif got != dtype and got not in _NUMERIC_WIDENING.get(dtype, ()):
            problems.append(f"{path} ({got.simpleString()} instead of {dtype.simpleString()})")
    return problems
