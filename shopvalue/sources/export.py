"""Scan of the nested event export and the daily-shard rule.

The export is one table per day, ``events_YYYYMMDD``, plus intraday and other
tables whose names also begin with ``events_``.  Each row carries the name of
the table it was read from in ``source_table``; stored as a partition column
(``source_table=events_20240101/``) the shard filter prunes directories at
planning time, stored as a plain column it is a pushed ``StringStartsWith``
filter plus an exact pattern test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvalue.schema import EXPORT_EVENTS, METRIC_CATALOG, REQUIRED_FIELDS, SHARD_CATALOG, missing_fields

# A daily shard is "events_" followed by exactly eight digits.
DAILY_SHARD_PATTERN = r"^events_[0-9]{8}\z"
INTRADAY_SHARD_PATTERN = r"^events_intraday_[0-9]{8}\z"
SHARD_PREFIX = "events_"


def is_daily_shard(name: Column) -> Column:
    """True when the table name is a daily shard."""
    return name.startswith(SHARD_PREFIX) & name.rlike(DAILY_SHARD_PATTERN)


def shard_date(name: Column) -> Column:
    """The shard's eight digits read as a date (NULL when not a valid date)."""
    return F.try_to_date(F.regexp_extract(name, r"([0-9]{8})$", 1), "yyyyMMdd")


def read_export(spark: SparkSession, path: str, one_table: bool = False) -> DataFrame:
    """Read the export with the declared nested schema.

    The file footer is checked first: a source without the required fields
    fails here instead of silently yielding NULL columns.  With ``one_table``
    the path must name a single table, which needs no ``source_table``.
    """
    if one_table and any(c in path for c in "*?[]{}"):
        raise ValueError(f"{path} is a pattern: name one table")
    found = spark.read.parquet(path).schema
    required = tuple(f for f in REQUIRED_FIELDS if not one_table or f != "source_table")
    problems = missing_fields(found, required=required)
    if problems:
        raise ValueError(f"export at {path} lacks required fields: {', '.join(problems)}")
    return spark.read.schema(EXPORT_EVENTS).parquet(path)


def daily_rows(events: DataFrame) -> DataFrame:
    """Rows read from daily shards only; intraday, backup and other tables drop."""
    return events.where(is_daily_shard(F.col("source_table")))


def latest_shards(events: DataFrame, days: int) -> DataFrame:
    """Rows of the daily shards of the last ``days`` calendar days, up to the latest shard.

    Finding the latest shard reads the table names alone; the range is then a
    plain comparison of names, which prunes directories or is pushed into Parquet.
    """
    name = F.col("source_table")
    dated = daily_rows(events).where(shard_date(name).isNotNull())
    last = dated.agg(F.max(name)).first()[0]
    if last is None:
        return dated
    first = dt.datetime.strptime(last[len(SHARD_PREFIX):], "%Y%m%d") - dt.timedelta(days=days - 1)
    return dated.where(name.between(f"{SHARD_PREFIX}{first:%Y%m%d}", last))


def read_shard_catalog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SHARD_CATALOG).parquet(path)


def read_metric_catalog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(METRIC_CATALOG).parquet(path)
