"""Streaming maintenance of the value and monthly tables.

Export files are read with ``readStream``; each micro-batch is applied in
``foreachBatch`` as an upsert into a state table kept in a shared folder:

* commerce base: the survivor rows of each deduplication group (a later copy
  that ranks higher replaces the kept row; late rows are never dropped);
* monthly commerce: the same with the prefixed user key;
* monthly traffic: one row per (month, kind, key) with the condition flags
  ORed, the first level of the exact two-level distinct count; counts per
  month follow from it, so a late event updates its own month and no month
  closes early.

Progress is kept in the streaming checkpoint.  Every upsert is idempotent,
so a batch replayed after a restart leaves the state as it was, and the
state tables are the whole truth the derived tables are computed from.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvalue.operators import customers as cu
from shopvalue.operators import monthly as mo
from shopvalue.operators import quality as qu
from shopvalue.operators.dedup import group_columns, group_key_text
from shopvalue.functions.text import clean_id
from shopvalue.plans import incremental as inc
from shopvalue.plans.state import PartitionedState
from shopvalue.schema import EXPORT_EVENTS
from shopvalue.sources.export import daily_rows

BatchFn = Callable[[DataFrame, int], None]

#: The customer table is rewritten in so many parts, each only when a customer in it changes.
CUSTOMER_BUCKETS = 64


def read_export_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files of the export as they arrive; ``path`` is one file, a folder of
    files, or a folder with a ``source_table=`` directory per shard."""
    path = path.rstrip("/")
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).isFile(place):
        # A stream takes a plain path for a folder, but a pattern may name a file.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(EXPORT_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_until_caught_up(stream: DataFrame, apply_batch: BatchFn, checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (stream.writeStream.foreachBatch(apply_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# ------------------------------------------------------------- commerce base

class CommerceBaseStream:
    """Survivor state of the commerce base under ``state_root``."""

    def __init__(self, spark: SparkSession, state_root: str):
        self.spark = spark
        self.state = f"{state_root.rstrip('/')}/commerce_state"

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        inc.merge_rows(inc.keyed_rows(batch), inc.commerce_state(self.spark, self.state))

    def transaction_base(self) -> DataFrame:
        return inc.transaction_base_from_state(self.spark, self.state)


def streaming_transaction_base(spark: SparkSession, source_path: str, state_root: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the commerce base up to date with every file now in the source."""
    job = CommerceBaseStream(spark, state_root)
    run_until_caught_up(read_export_stream(spark, source_path, max_files_per_trigger), job.apply,
                        f"{state_root.rstrip('/')}/_checkpoint_base")
    return job.transaction_base()


def streaming_data_quality(spark: SparkSession, source_path: str, state_root: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """The quality row over the streamed base; counts follow the survivors."""
    return qu.data_quality(streaming_transaction_base(spark, source_path, state_root, max_files_per_trigger))


class CustomerStream(CommerceBaseStream):
    """Per-customer sums kept current: only users touched by a batch are
    recomputed, and only their buckets rewritten; recency is measured to the
    latest commerce event at read time."""

    def __init__(self, spark: SparkSession, state_root: str):
        super().__init__(spark, state_root)
        schema = self._bucketed(cu.customer_sums(self.transaction_base())).schema
        self.customers = PartitionedState(spark, f"{state_root.rstrip('/')}/customer_sums", schema, "_bucket")

    @staticmethod
    def _bucketed(users: DataFrame) -> DataFrame:
        return users.withColumn("_bucket", F.pmod(F.xxhash64("user_id"), F.lit(CUSTOMER_BUCKETS)).cast("string"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # A group's user part is user_id, else user_pseudo_id, so the rows a
        # batch can replace belong to one of these two ids.
        commerce = daily_rows(batch).where(F.col("event_name").isin("purchase", "refund"))
        users = (commerce.select(F.explode(F.array("user_id", "user_pseudo_id")).alias("user_id"))
                 .where(F.col("user_id").isNotNull()).distinct().checkpoint(eager=True))
        super().apply(batch, batch_id)
        fresh = self._bucketed(cu.customer_sums(self.transaction_base().join(users, "user_id", "left_semi")))
        touched = self.customers.partitions_of(self._bucketed(users))
        if touched:
            others = self.customers.read(touched).join(users, "user_id", "left_anti")
            self.customers.replace(others.unionByName(fresh), touched)

    def customer_summary(self) -> DataFrame:
        end = self.transaction_base().agg(F.max("event_date").alias("analysis_end_date"))
        return cu.finish_customer_summary(self.customers.read().drop("_bucket"), end)


def streaming_customer_summary(spark: SparkSession, source_path: str, state_root: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    job = CustomerStream(spark, state_root)
    run_until_caught_up(read_export_stream(spark, source_path, max_files_per_trigger), job.apply,
                        f"{state_root.rstrip('/')}/_checkpoint_customers")
    return job.customer_summary()


# ------------------------------------------------------------- monthly tables

class MonthlyCommerceStream:
    """Survivor state keyed by the prefixed user key, partitioned by month."""

    def __init__(self, spark: SparkSession, state_root: str):
        schema = self.keyed(spark.createDataFrame([], EXPORT_EVENTS)).schema
        self.state = PartitionedState(spark, f"{state_root.rstrip('/')}/monthly_commerce_state", schema,
                                      inc.STATE_PARTITION)

    @staticmethod
    def keyed(batch: DataFrame) -> DataFrame:
        rows = (mo.session_frame(batch).where(F.col("event_name").isin("purchase", "refund"))
                .withColumn("_transaction_id", clean_id(F.col("ecommerce.transaction_id"))))
        user = F.coalesce(F.col("analytics_user_key"), F.lit(mo.UNKNOWN_KEY))
        keyed = rows.select("*", *group_columns(user, F.col("_transaction_id")))
        return (keyed.withColumn("_key", group_key_text())
                .withColumn(inc.STATE_PARTITION, F.date_format("month", "'m'yyyyMM")))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        inc.merge_rows(self.keyed(batch), self.state)

    def monthly_commerce(self) -> DataFrame:
        return mo.monthly_commerce(self.state.read())


def streaming_monthly_commerce(spark: SparkSession, source_path: str, state_root: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    job = MonthlyCommerceStream(spark, state_root)
    run_until_caught_up(read_export_stream(spark, source_path, max_files_per_trigger), job.apply,
                        f"{state_root.rstrip('/')}/_checkpoint_monthly_commerce")
    return job.monthly_commerce()


class MonthlyTrafficStream:
    """Distinct (month, kind, key) facts with ORed flags, partitioned by month."""

    def __init__(self, spark: SparkSession, state_root: str):
        schema = mo.key_facts(mo.session_frame(spark.createDataFrame([], EXPORT_EVENTS))).schema
        self.state = PartitionedState(spark, f"{state_root.rstrip('/')}/traffic_keys", schema, "month")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Row counts are summed, so a replayed batch must not be applied twice.
        if batch_id <= self.state.last_batch():
            return
        facts = mo.key_facts(mo.session_frame(batch)).checkpoint(eager=True)
        months = self.state.partitions_of(facts)
        if months:
            merged = mo.merge_key_facts(self.state.read(months).unionByName(facts))
            self.state.replace(merged, months, batch_id)

    def monthly_traffic(self) -> DataFrame:
        return mo.traffic_from_key_facts(self.state.read())


def streaming_monthly_traffic(spark: SparkSession, source_path: str, state_root: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    job = MonthlyTrafficStream(spark, state_root)
    run_until_caught_up(read_export_stream(spark, source_path, max_files_per_trigger), job.apply,
                        f"{state_root.rstrip('/')}/_checkpoint_monthly_traffic")
    return job.monthly_traffic()


# ------------------------------------------------------------- runnable jobs

def _state_root(spark: SparkSession) -> str:
    import uuid

    from shopvalue.session import checkpoint_root

    return f"{checkpoint_root(spark)}/shopvalue-stream-{uuid.uuid4().hex}"


def _export(source_dir: str) -> str:
    return f"{source_dir.rstrip('/')}/export_events.parquet"


def transaction_base_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the export into the commerce base; columns of the streamed table."""
    base = streaming_transaction_base(spark, _export(source_dir), _state_root(spark))
    return base.select("user_id", "event_name", "event_date", "source_transaction_id", "currency",
                       "gross_revenue_local", "refund_revenue_local", "gross_revenue_usd",
                       "refund_revenue_usd")


def data_quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    quality = streaming_data_quality(spark, _export(source_dir), _state_root(spark))
    return quality.select("commerce_events", "purchase_events", "refund_events",
                          "eligible_purchase_events", "distinct_purchase_currencies",
                          "user_id_coverage_rate", "transaction_id_coverage_rate",
                          "revenue_coverage_rate")


def customer_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    customers = streaming_customer_summary(spark, _export(source_dir), _state_root(spark))
    return customers.select("user_id", "first_purchase_date", "last_purchase_date", "order_count",
                            "refund_event_count", "days_since_last_purchase", "net_revenue_local",
                            "net_revenue_usd", "analysis_end_date")


def monthly_traffic_job(spark: SparkSession, source_dir: str) -> DataFrame:
    traffic = streaming_monthly_traffic(spark, _export(source_dir), _state_root(spark))
    return traffic.select("month", "observed_event_days", "is_complete_month", "events", "total_users",
                          "active_users", "identified_users", "new_users", "sessions",
                          "engaged_sessions", "purchase_users", "purchase_sessions")


def monthly_commerce_job(spark: SparkSession, source_dir: str) -> DataFrame:
    commerce = streaming_monthly_commerce(spark, _export(source_dir), _state_root(spark))
    return commerce.select("month", "orders", "refund_events", "purchasers", "identified_purchasers",
                           "gross_revenue_local", "net_revenue_local", "gross_revenue_usd",
                           "net_revenue_usd")
