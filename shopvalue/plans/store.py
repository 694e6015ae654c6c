"""Output tables with all-or-nothing publication.

Each write goes to a fresh version folder; only after Spark's job commit
succeeds is a one-row marker (path, input fingerprint, row count, version)
added under ``_published/<table>``.  Readers follow the newest marker, so a
half-written version is never visible, and a restarted run can tell which
tables are complete and built from the current input.  Earlier versions stay
in place for readers still holding them; a retention job can remove them.
"""

from __future__ import annotations

import uuid
from dataclasses import astuple, dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKER_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("fingerprint", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("version", T.LongType()),
    T.StructField("source", T.StringType()),
])


class EmptyResult(RuntimeError):
    """A table that must not be empty came out empty; nothing was published."""


@dataclass(frozen=True)
class Published:
    table_name: str
    path: str
    fingerprint: str
    rows: int
    version: int
    source: str | None = None


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _marker_path(self, name: str) -> str:
        return f"{self.root}/_published/{name}"

    def published(self, name: str) -> Published | None:
        """The marker of a table, or None when it was never completely written."""
        try:
            markers = self.spark.read.schema(MARKER_SCHEMA).json(self._marker_path(name))
        except AnalysisException:
            return None
        newest = markers.where(F.col("path").isNotNull()).orderBy(F.col("version").desc()).first()
        return None if newest is None else Published(**newest.asDict())

    def exists(self, name: str) -> bool:
        return self.published(name) is not None

    def read(self, name: str) -> DataFrame:
        marker = self.published(name)
        if marker is None:
            raise FileNotFoundError(f"table {name} has not been built under {self.root}")
        return self.spark.read.parquet(marker.path)

    def write(self, name: str, df: DataFrame, fingerprint: str,
              partition_by: tuple[str, ...] = (), cluster_by: tuple[str, ...] = (),
              require_rows: bool = False, source: str | None = None) -> Published:
        """Write a new version and publish it; replaces the published version.

        ``source`` names the state of the raw data behind the table, so that
        tables of different refreshes can be told apart.

        Rows are rebalanced on the partition columns (AQE splits a skewed
        value over several tasks) and sorted within files by ``cluster_by``
        so Parquet min/max statistics skip row groups on those columns.  A
        table without partitions is dealt out by ranges of these columns, so
        each file has a range of its own and a filter skips whole files.
        """
        path = f"{self.root}/{name}/_version={uuid.uuid4().hex}"
        out = df
        if partition_by:
            out = out.hint("rebalance", *partition_by)
        elif cluster_by:
            out = out.repartitionByRange(*cluster_by)
        if cluster_by:
            out = out.sortWithinPartitions(*partition_by, *cluster_by)
        writer = out.write.mode("error")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        rows = self.spark.read.parquet(path).count()
        if require_rows and rows == 0:
            raise EmptyResult(f"{name} has no rows; nothing published")
        return self.publish(name, path, fingerprint, rows, source)

    def publish(self, name: str, path: str, fingerprint: str, rows: int, source: str | None = None) -> Published:
        """Make a completely written folder the table's current version."""
        before = self.published(name)
        marker = Published(name, path, fingerprint, rows, before.version + 1 if before else 1, source)
        (self.spark.createDataFrame([astuple(marker)], MARKER_SCHEMA)
         .coalesce(1).write.mode("append").json(self._marker_path(name)))
        return marker


def input_fingerprint(files: DataFrame) -> str:
    """Order-independent digest of a file listing (path, length, modification time).

    Summing 64-bit hashes as decimals keeps the aggregate one small row
    however many files the source holds.
    """
    row = files.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")),
                   F.lit(0)).cast("string").alias("h"),
        F.coalesce(F.sum("length"), F.lit(0)).alias("b"),
    ).first()
    return f"{row['n']}-{row['b']}-{row['h']}"


def file_listing(spark: SparkSession, path: str) -> DataFrame:
    """Data files under a path, from the listing only (content is not read)."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet").load(path)
            .select("path", "length", "modificationTime"))
