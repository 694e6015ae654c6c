"""Readers for the event export, its shard listing and the metric catalogue."""

from shopvalue.sources.export import (
    DAILY_SHARD_PATTERN, daily_rows, is_daily_shard, read_export, read_metric_catalog,
    read_shard_catalog, shard_date,
)

__all__ = [
    "DAILY_SHARD_PATTERN", "daily_rows", "is_daily_shard", "read_export",
    "read_metric_catalog", "read_shard_catalog", "shard_date",
]
