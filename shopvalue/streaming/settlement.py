"""Order revenue that is final, released once as the daily shards stream in.

An order opens with the first shard that has its purchase and takes refunds
for 60 days.  A refund may arrive up to three days before its order.  State
holds open orders and such waiting refunds only, so it stays as large as two
months of purchases however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvalue.operators.dedup import keep_survivors
from shopvalue.operators.transactions import commerce_events, keyed_commerce_rows, shape_transactions
from shopvalue.plans.state import PartitionedState
from shopvalue.schema import EXPORT_EVENTS
from shopvalue.sources.export import daily_rows, shard_date
from shopvalue.streaming.jobs import _export, _state_root, read_export_stream, run_until_caught_up

REFUND_DAYS = 60
EARLY_REFUND_DAYS = 3

OPEN, SETTLED, SET_ASIDE = "open", "settled", "aside"


class OrderSettlement:
    """Orders under ``state_root``: open ones, settled ones, and rows that belong to no open order.

    Files must arrive in the order of their shards.  What a batch settles,
    sets aside and leaves open is published in one step together with the
    batch's number, so a batch that is replayed after a restart changes nothing.
    """

    def __init__(self, spark: SparkSession, state_root: str):
        schema = self._arrivals(spark.createDataFrame([], EXPORT_EVENTS)).selectExpr(
            "*", "CAST(NULL AS date) AS order_day", "'' AS _place").schema
        self.rows = PartitionedState(spark, f"{state_root.rstrip('/')}/order_settlement", schema, "_place")

    @staticmethod
    def _arrivals(events: DataFrame) -> DataFrame:
        """Purchases and refunds with an id, and the date of their shard."""
        rows = keyed_commerce_rows(commerce_events(events.select(*EXPORT_EVENTS.names)))
        return (rows.withColumn("_arrived", shard_date(F.col("source_table")))
                .where(F.col("_transaction_id").isNotNull() & F.col("_arrived").isNotNull()))

    def _placed(self, place: str) -> DataFrame:
        return self.rows.read().where(F.col("_place").startswith(place))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self.rows.last_batch():
            return
        latest = daily_rows(batch).agg(F.max(shard_date(F.col("source_table")))).first()[0]
        if latest is None:
            return
        fresh = self._arrivals(batch).checkpoint()
        # An order is released once: what comes later for its id is set aside.
        known = fresh.select("_transaction_id").distinct()
        released = self._placed(SETTLED).select("_transaction_id").join(known, "_transaction_id", "left_semi").distinct()
        current = self.rows.read([OPEN]).drop("order_day", "_place").unionByName(
            fresh.join(released, "_transaction_id", "left_anti"))
        orders = current.where(F.col("event_name") == "purchase").groupBy("_transaction_id").agg(
            F.min("_arrived").alias("order_day"))

        now, day, arrived = F.lit(latest), F.col("order_day"), F.col("_arrived")
        in_period = arrived.between(F.date_sub(day, EARLY_REFUND_DAYS), F.date_add(day, REFUND_DAYS))
        place = (F.when(day.isNull() & (arrived >= F.date_sub(now, EARLY_REFUND_DAYS)), OPEN)
                 .when(day.isNull() | ~in_period, f"{SET_ASIDE}-{batch_id}")
                 .when(F.date_add(day, REFUND_DAYS) < now, f"{SETTLED}-{batch_id}").otherwise(OPEN))
        placed = current.join(orders, "_transaction_id", "left").withColumn("_place", place).checkpoint()
        settled = F.col("_place").startswith(SETTLED)
        late = fresh.join(released, "_transaction_id", "left_semi").selectExpr(
            "*", "CAST(NULL AS date) AS order_day", f"'{SET_ASIDE}-{batch_id}' AS _place")
        self.rows.replace(keep_survivors(placed.where(settled)).unionByName(placed.where(~settled)).unionByName(late),
                          [OPEN, f"{SETTLED}-{batch_id}", f"{SET_ASIDE}-{batch_id}"], batch_id)

    def settled_orders(self) -> DataFrame:
        """One row for each order whose refund period is over."""
        kept = shape_transactions(self._placed(SETTLED), F.col("order_day"))
        return kept.groupBy("source_transaction_id", "order_day").agg(
            F.sum("refund_event").alias("refund_events"),
            *[F.sum(f"{kind}_revenue_usd").alias(f"{kind}_revenue_usd") for kind in ("gross", "refund", "net")])

    def set_aside(self) -> DataFrame:
        """Refunds that match no order in its refund period, and purchases that repeat a released id."""
        return shape_transactions(self._placed(SET_ASIDE), F.col("source_table"))


def streaming_order_settlement(spark: SparkSession, source_path: str, state_root: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Settle orders with every file now in the source; a restart goes on where the last run stopped."""
    job = OrderSettlement(spark, state_root)
    run_until_caught_up(read_export_stream(spark, source_path, max_files_per_trigger), job.apply,
                        f"{state_root.rstrip('/')}/_checkpoint_settlement")
    return job.settled_orders()


def order_settlement_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the export and return the orders whose revenue is final."""
    return streaming_order_settlement(spark, _export(source_dir), _state_root(spark))
