"""One clean event table from the raw shards.

A daily shard replaces the intraday shard of its day.  Rows that agree in
every column but the shard's name are one event, wherever they lie.  Events
go to a table by event day, those without a valid date to a quarantine table;
both are written in one pass over the export and published afterwards.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopvalue.functions.text import row_digest
from shopvalue.plans.store import TableStore, file_listing, input_fingerprint
from shopvalue.session import checkpoint_root
from shopvalue.sources.export import INTRADAY_SHARD_PATTERN, is_daily_shard

EVENTS, QUARANTINE = "curated_events", "quarantined_events"
#: About how many events one file holds; a larger day is dealt to several tasks.
FILE_ROWS = 2_000_000


def without_overlaps(events: DataFrame) -> DataFrame:
    """Rows of daily shards, and of intraday shards whose day has no daily one yet."""
    name = F.col("source_table")
    daily = is_daily_shard(name)
    day = F.right(name, F.lit(8))
    # One row for each daily shard, so at most one for each day of the history.
    complete = events.where(daily).select(day.alias("_complete_day")).distinct()
    chosen = events.where(daily | name.rlike(INTRADAY_SHARD_PATTERN)).withColumn("_daily", daily)
    return chosen.join(F.broadcast(complete), day == F.col("_complete_day"), "left").where(
        F.col("_daily") | F.col("_complete_day").isNull()).drop("_complete_day")


def distinct_events(rows: DataFrame, days: DataFrame) -> DataFrame:
    """One row for each event, from a daily shard if it has one.

    Rows are dealt by day, and those of a large day by columns that copies share.
    That is also how they are written, so whole rows are shuffled once; their
    digests are made afterwards, as they would not compress on the way.
    ``days`` has the rows of each day.
    """
    plain = [c for c in rows.columns if c not in ("source_table", "event_day", "_daily")]
    parts = F.broadcast(days.select(F.col("event_day").alias("_day"), F.ceil(F.col("rows") / FILE_ROWS).alias("_parts")))
    spread = F.xxhash64("event_timestamp", "event_bundle_sequence_id", "user_pseudo_id")
    placed = rows.join(parts, F.col("event_day").eqNullSafe(F.col("_day"))).withColumn("_part", F.pmod(spread, "_parts"))
    # A fixed number of tasks: Spark would join them by their compressed size,
    # while the rows are sorted uncompressed.
    total = days.agg(F.sum("rows")).first()[0] or 0
    tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // FILE_ROWS)
    dealt = placed.select(*plain, "source_table", "event_day", "_part").repartition(tasks, "event_day", "_part")
    told = dealt.withColumn("_digest", row_digest(plain)).withColumn(
        "dataset", F.when(F.col("event_day").isNull(), QUARANTINE).otherwise(EVENTS))
    # Names of daily shards come before those of intraday ones.
    best = Window.partitionBy("dataset", "event_day", "_part", "_digest").orderBy("source_table")
    return told.withColumn("_rank", F.row_number().over(best)).where("_rank = 1").drop("_rank", "_digest", "_part")


def _rows_written(spark: SparkSession, path: str, like: DataFrame) -> int:
    """Counts a table's rows, and gives it an empty file when no row went there."""
    try:
        return spark.read.parquet(path).count()
    except AnalysisException:
        like.limit(0).write.parquet(path)
        return 0


def build_curated_events(events: DataFrame, store: TableStore, fingerprint: str) -> DataFrame:
    """Writes and publishes both tables; returns events, repeats and intraday events by day.

    ``event_day`` is null for the quarantine.  Each run replaces both tables.
    """
    spark = events.sparkSession
    checkpoint_root(spark)
    rows = without_overlaps(events).withColumn("event_day", F.try_to_date(F.col("event_date"), "yyyyMMdd"))
    days = rows.groupBy("event_day").agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    folder = f"{store.root}/{EVENTS}/_version={uuid.uuid4().hex}"
    distinct_events(rows, days).write.partitionBy("dataset", "event_day").parquet(folder)
    for name in (EVENTS, QUARANTINE):
        like = events if name == QUARANTINE else events.withColumn("event_day", F.lit(None).cast("date"))
        path = f"{folder}/dataset={name}"
        store.publish(name, path, fingerprint, _rows_written(spark, path, like))

    intraday = F.col("source_table").rlike(INTRADAY_SHARD_PATTERN)
    written = [store.read(EVENTS).select(F.col("event_day").cast("date").alias("event_day"), "source_table"),
               store.read(QUARANTINE).select(F.lit(None).cast("date").alias("event_day"), "source_table")]
    kept = written[0].unionByName(written[1]).groupBy(F.col("event_day").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(intraday).alias("intraday_events"))
    return days.join(kept, F.col("event_day").eqNullSafe(F.col("day"))).select(
        "event_day", "events", (F.col("rows") - F.col("events")).alias("repeated_rows"), "intraday_events").orderBy("event_day")


def curated_events_build(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean the export in a folder, every column of it, into a table of events by day."""
    path = f"{source_dir.rstrip('/')}/export_events.parquet"
    store = TableStore(spark, output_dir or f"{checkpoint_root(spark)}/curated-{uuid.uuid4().hex}")
    return build_curated_events(spark.read.parquet(path), store, input_fingerprint(file_listing(spark, path)))
