"""A table that is updated a few partitions at a time and never in place.

Every update writes the partitions it changes to a folder of its own and then
appends one small file that says where those partitions now are.  Readers
follow the newest entry of each partition, so an update that stops half-way
leaves the earlier state whole, and a frame read before an update stays valid.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHANGES = "partition string, folder string, version bigint, batch bigint"


class PartitionedState:
    """Rows of ``schema`` under ``root``, kept by the values of one column.

    That column holds few values, which are safe in a path: days, months or
    buckets.  One job at a time may write.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, partition: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition = partition

    def _changes(self) -> DataFrame:
        try:
            return self.spark.read.schema(CHANGES).json(f"{self.root}/changes")
        except AnalysisException:  # nothing written yet
            return self.spark.createDataFrame([], CHANGES)

    def last_batch(self) -> int:
        """The highest batch number given to ``replace``, -1 before the first."""
        last = self._changes().agg(F.max("batch")).first()[0]
        return -1 if last is None else last

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """The partitions that some rows belong to."""
        return [r[0] for r in rows.select(F.col(self.partition).cast("string")).distinct().collect()]

    def read(self, partitions: list[str] | None = None) -> DataFrame:
        """All rows, or those of the given partitions only."""
        newest = self._changes().groupBy("partition").agg(F.max_by("folder", "version").alias("folder")).collect()
        folders = [f"{self.root}/rows/{r['folder']}" for r in newest
                   if r["folder"] and (partitions is None or r["partition"] in partitions)]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return (self.spark.read.schema(self.schema).option("basePath", f"{self.root}/rows")
                .parquet(*sorted(folders)).select(*self.schema.names))

    def replace(self, rows: DataFrame, partitions: list[str], batch: int | None = None) -> None:
        """Put ``rows`` in the place of all that the given partitions hold."""
        update = f"update=u{uuid.uuid4().hex}"
        written = f"{self.root}/rows/{update}"
        (rows.select(*self.schema.names).hint("rebalance", self.partition)
         .write.mode("error").partitionBy(self.partition).parquet(written))
        filled = set(self.partitions_of(self.spark.read.schema(self.schema).parquet(written)))
        version = (self._changes().agg(F.max("version")).first()[0] or 0) + 1
        entries = [(p, f"{update}/{self.partition}={p}" if p in filled else None, version, batch) for p in partitions]
        self.spark.createDataFrame(entries, CHANGES).coalesce(1).write.mode("append").json(f"{self.root}/changes")
