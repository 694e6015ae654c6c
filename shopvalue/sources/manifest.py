"""What a run would read: the shard listing and a pre-run size estimate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvalue.sources.export import (
    DAILY_SHARD_PATTERN, INTRADAY_SHARD_PATTERN, SHARD_PREFIX, daily_rows, is_daily_shard, shard_date,
)

#: The steps that scan the raw export, and the columns that each leaves out.
UNUSED_COLUMNS = {"transaction_base": ("is_active_user", "platform"), "monthly_metrics": ("platform",)}


class NoDailyShards(RuntimeError):
    """The source has no table matching the daily-shard rule."""


def source_manifest(catalog: DataFrame) -> DataFrame:
    """Every ``events_`` table with its kind, shard date and inclusion flag."""
    name = F.col("table_name")
    kind = (F.when(name.rlike(DAILY_SHARD_PATTERN), F.lit("daily"))
             .when(name.rlike(INTRADAY_SHARD_PATTERN), F.lit("intraday"))
             .otherwise(F.lit("other")))
    return (catalog.where(name.startswith(SHARD_PREFIX))
            .select("table_name", "table_type", kind.alias("shard_kind"))
            .withColumn("shard_date", F.when(F.col("shard_kind") != "other", shard_date(name)))
            .withColumn("included", F.col("shard_kind") == "daily"))


def require_daily_shards(manifest: DataFrame) -> DataFrame:
    """Fail when no listed table is a daily shard; return the manifest otherwise."""
    if manifest.where(F.col("included")).limit(1).count() == 0:
        raise NoDailyShards("no daily shard (events_ followed by eight digits) in the source")
    return manifest


def export_files(spark: SparkSession, path: str) -> DataFrame:
    """Files under the export path with their sizes, from the file listing only.

    ``binaryFile`` with only ``path`` and ``length`` selected lists files
    without reading their content.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(path)
             .select("path", "length"))
    # In a layout partitioned by table, the table name is in the path.
    table = F.regexp_extract(F.col("path"), r"source_table=([^/]+)", 1)
    return files.withColumn("source_table", F.nullif(table, F.lit("")))


def _planned_bytes(scan: DataFrame) -> int:
    """Spark's own estimate of what a scan reads, from file sizes and column widths."""
    return int(scan._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def scan_estimate(events: DataFrame, files: DataFrame) -> DataFrame:
    """Bytes the two raw scans would read, per step and in total, before any write.

    ``file_bytes`` is the size of the files each scan lists (an upper bound:
    column pruning reads less); in a layout partitioned by table only the
    daily shards count.  ``column_bytes`` is the planner's estimate for the
    columns each step selects.  No event is read for either.
    """
    daily_files = files.where(F.col("source_table").isNull() | is_daily_shard(F.col("source_table")))
    file_bytes = daily_files.agg(F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("file_bytes"),
                                 F.count(F.lit(1)).alias("files"))
    rows = daily_rows(events)
    planned = [(step, _planned_bytes(rows.drop(*unused))) for step, unused in UNUSED_COLUMNS.items()]
    steps = events.sparkSession.createDataFrame(planned, "step string, column_bytes bigint")
    with_files = steps.crossJoin(F.broadcast(file_bytes))
    total = with_files.agg(F.lit("total").alias("step"), F.sum("column_bytes").alias("column_bytes"),
                           F.sum("file_bytes").cast("bigint").alias("file_bytes"),
                           F.sum("files").cast("bigint").alias("files"))
    out = with_files.unionByName(total)
    return out.select("step", "files", "file_bytes", "column_bytes",
                      F.round(F.col("file_bytes") / 1e9, 3).alias("file_gb"),
                      F.round(F.col("column_bytes") / 1e9, 3).alias("column_gb"))
