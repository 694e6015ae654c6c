"""Incremental maintenance: merging new daily shards into the commerce base,
and refreshing only the months that new shards touch.

The base is kept as its survivor rows in raw form, partitioned by event date,
because choosing a group's survivor again needs the server offset and
timestamp the shaped base does not carry.  A merge re-ranks only the groups
that new rows join and rewrites only the event-date partitions those groups
occupied or now occupy.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvalue.functions.text import clean_id
from shopvalue.operators import changes as ch
from shopvalue.operators import monthly as mo
from shopvalue.operators import quality as qu
from shopvalue.operators.dedup import GROUP_COLUMNS, group_columns, group_key_text, keep_survivors
from shopvalue.operators.transactions import commerce_events, keyed_commerce_rows, shape_transactions, transaction_base
from shopvalue.plans.state import PartitionedState
from shopvalue.plans.store import TableStore
from shopvalue.schema import EXPORT_EVENTS
from shopvalue.sources.export import daily_rows

STATE_PARTITION = "_state_date"


def keyed_rows(events: DataFrame) -> DataFrame:
    """Daily commerce rows with group columns, key text and state partition."""
    day = F.when(F.col("event_date").rlike(r"^[0-9]{8}\z"), F.col("event_date")).otherwise(F.lit("invalid"))
    return (keyed_commerce_rows(events).withColumn("_key", group_key_text())
            .withColumn(STATE_PARTITION, F.concat(F.lit("d"), F.coalesce(day, F.lit("invalid")))))


def commerce_state(spark: SparkSession, state_path: str) -> PartitionedState:
    """The survivor rows of the commerce base, by event date."""
    schema = keyed_rows(spark.createDataFrame([], EXPORT_EVENTS)).schema
    return PartitionedState(spark, state_path, schema, STATE_PARTITION)


def merge_rows(fresh: DataFrame, state: PartitionedState) -> None:
    """Upsert keyed commerce rows into a survivor state.

    The state's keys are scanned for the partitions that the new rows' groups
    occupy; only those partitions are read in full and rewritten.  Applying
    the same rows twice gives the same state, so a replayed batch is harmless.
    """
    fresh = fresh.select(*state.schema.names).checkpoint(eager=True)
    if fresh.isEmpty():
        return
    keys = fresh.select("_key").distinct()
    occupied = state.read().select("_key", state.partition).join(keys, "_key", "left_semi")
    touched = state.partitions_of(occupied.select(state.partition).unionByName(fresh.select(state.partition)))
    old = state.read(touched)
    winners = keep_survivors(old.join(keys, "_key", "left_semi").unionByName(fresh))
    state.replace(old.join(keys, "_key", "left_anti").unionByName(winners), touched)


def rows_of_shards(events: DataFrame, shards: DataFrame) -> DataFrame:
    """Rows of the named shards.

    The range of names lets the scan skip folders, or parts of Parquet files,
    that hold other days only.
    """
    first, last = shards.agg(F.min("source_table"), F.max("source_table")).first()
    near = events.where(F.col("source_table").between(F.lit(first), F.lit(last)))
    # One name for each day of the export.
    return near.join(F.broadcast(shards), "source_table", "left_semi")


def merge_shards(spark: SparkSession, new_events: DataFrame, state_path: str, log_path: str) -> DataFrame:
    """Upsert the commerce rows of new daily shards into the survivor state.

    The first merge creates the state.  Every merged shard is recorded, also
    one without purchases or refunds; recorded shards are skipped, so merging
    a shard twice changes nothing.  Returns the merged shard names.
    """
    shards = daily_rows(new_events).select("source_table").distinct()
    try:
        shards = shards.join(spark.read.schema("source_table string").parquet(log_path), "source_table", "left_anti")
    except AnalysisException:  # no shard merged yet
        pass
    shards = shards.checkpoint(eager=True)
    merge_rows(keyed_rows(rows_of_shards(new_events, shards)), commerce_state(spark, state_path))
    shards.write.mode("append").parquet(log_path)
    return shards


def transaction_base_from_state(spark: SparkSession, state_path: str) -> DataFrame:
    """The shaped commerce base over the survivor state."""
    return shape_transactions(commerce_state(spark, state_path).read().drop(STATE_PARTITION, "_key"))


# ------------------------------------------------------------------ months

def touched_months(all_events: DataFrame, new_events: DataFrame) -> DataFrame:
    """Months whose monthly KPIs can change when ``new_events`` arrive.

    The months of the new rows; every month holding a row of a commerce
    group that a new row joins (its kept row may move); and every month in
    which a buyer with a new purchase has one.  Of ``all_events``, purchases
    and refunds are enough.
    """
    months = mo.session_frame(new_events).select("month").distinct()
    new_sales = mo.session_frame(commerce_events(new_events).checkpoint())
    sales = mo.session_frame(commerce_events(all_events))
    keyed_all = _month_keys(sales)
    keyed_new = _month_keys(new_sales)
    # Group columns are NULL by design in some parts, so match null-safely.
    new_groups = keyed_new.select(*[F.col(c).alias(f"_n{c}") for c in GROUP_COLUMNS]).distinct()
    match = [F.col(c).eqNullSafe(F.col(f"_n{c}")) for c in GROUP_COLUMNS]
    cond = match[0]
    for m in match[1:]:
        cond = cond & m
    group_months = keyed_all.join(new_groups, cond, "left_semi").select("month").distinct()
    buyers = (new_sales.where((F.col("event_name") == "purchase") & F.col("analytics_user_key").isNotNull())
              .select("analytics_user_key").distinct())
    # A late first purchase also changes the month that counted the buyer as new before.
    buyer_months = (sales.where(F.col("event_name") == "purchase")
                    .join(buyers, "analytics_user_key", "left_semi").select("month"))
    return months.unionByName(group_months).unionByName(buyer_months).distinct()


def _month_keys(rows: DataFrame) -> DataFrame:
    user = F.coalesce(F.col("analytics_user_key"), F.lit(mo.UNKNOWN_KEY))
    return rows.select("month", *group_columns(user, clean_id(F.col("ecommerce.transaction_id"))))


def refresh_monthly_tables(spark: SparkSession, store: TableStore, all_events: DataFrame,
                           new_events: DataFrame, catalog: DataFrame, fingerprint: str) -> DataFrame:
    """Recompute the touched months of monthly_metrics and monthly_metric_changes.

    Traffic is recomputed from the events of touched months only; commerce
    groups and first purchases need their whole history, which is the
    purchase and refund rows alone; these are read from the export once.  Untouched months are carried over from
    the published tables.  The quality row is renewed too, because a new
    currency changes the money basis of the change table.  Returns the
    touched months.
    """
    sales = commerce_events(all_events).checkpoint()
    months = F.broadcast(touched_months(sales, new_events)).checkpoint(eager=True)
    in_touched = mo.session_frame(all_events).join(F.broadcast(months), "month", "left_semi")
    kept = mo.kept_commerce(mo.session_frame(sales)).checkpoint(eager=True)
    facts = mo.monthly_facts(mo.monthly_traffic(in_touched), mo.monthly_commerce(kept),
                             mo.repeat_purchasers(kept), mo.new_purchasers(kept))
    fresh = mo.monthly_metrics(facts)
    old = store.read("monthly_metrics")
    metrics = (old.join(F.broadcast(months), "month", "left_anti")
               .unionByName(fresh.select(*old.columns)))
    store.write("monthly_metrics", metrics, fingerprint, ("month",))
    store.write("data_quality", qu.data_quality(transaction_base(sales)), fingerprint)
    monthly = store.read("monthly_metrics")
    changes = ch.monthly_metric_changes(ch.metric_long(monthly, catalog, store.read("data_quality")))
    store.write("monthly_metric_changes", changes, fingerprint, ("month",))
    return months
