"""Value quantiles of any mix of cohorts from one stored summary per cohort.

The summary of a first-purchase month is a KLL sketch of its customers' net
revenue, once in local money and once in USD.  Sketches merge, so years,
seasons or any other choice of months need no customer again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvalue.operators.customers import customer_summary
from shopvalue.operators.quality import data_quality, pick, table_basis
from shopvalue.operators.transactions import transaction_base
from shopvalue.plans.store import TableStore, file_listing, input_fingerprint
from shopvalue.session import checkpoint_root
from shopvalue.sources.export import read_export

TABLE = "cohort_value_summaries"
#: Ranks err by about 0.3 % of the customers with this size; up to it they are exact.
SKETCH_SIZE = 1600
PERCENTS = (50, 75, 90, 95)


def cohort_value_summaries(customers: DataFrame) -> DataFrame:
    """Customers and sketches of their net revenue by first-purchase month, null for an unknown one."""
    return customers.groupBy("first_purchase_month").agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.kll_sketch_agg_double(f"net_revenue_{money}", SKETCH_SIZE).alias(f"value_{money}") for money in ("local", "usd")])


def value_quantiles(summaries: DataFrame, groups: Column, basis: DataFrame) -> DataFrame:
    """Value quantiles of groups of cohorts, from their summaries alone.

    ``groups`` is an array of (group_type, group_label) that a month belongs
    to; ``basis`` is one row whose ``metric_basis`` chooses the money.
    """
    chosen = summaries.crossJoin(F.broadcast(basis.select("metric_basis"))).select(
        F.explode(groups).alias("group"), "customers",
        pick(F.col("metric_basis"), "value_local", "value_usd").alias("value"))
    merged = chosen.groupBy("group").agg(
        F.sum("customers").alias("customers"), F.kll_merge_agg_double("value", SKETCH_SIZE).alias("value"))
    values = F.kll_sketch_get_quantile_double("value", F.array(*[F.lit(p / 100) for p in PERCENTS]))
    rows = merged.select("group.*", "customers", F.explode(F.arrays_zip(
        F.array(*[F.lit(p).cast("bigint") for p in PERCENTS]).alias("q_percent"), values.alias("net_value"))).alias("q"))
    return rows.select("group_type", "group_label", "q.q_percent", "customers", "q.net_value")


def season_groups(month: Column) -> Column:
    """A month's year, its calendar month over all years, and all customers."""
    def group(kind: str, label: Column) -> Column:
        return F.struct(F.lit(kind).alias("group_type"), label.alias("group_label"))

    known = F.array(group("year", F.date_format(month, "yyyy")), group("season", F.date_format(month, "MM")))
    everyone = F.array(group("all", F.lit("all")))
    return F.when(month.isNull(), everyone).otherwise(F.concat(known, everyone))


def acquisition_value_quantiles(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Customer value by year and season of the first purchase."""
    store = TableStore(spark, output_dir or f"{checkpoint_root(spark)}/value-{uuid.uuid4().hex}")
    path = f"{source_dir.rstrip('/')}/export_events.parquet"
    transactions = transaction_base(read_export(spark, path)).checkpoint()
    store.write(TABLE, cohort_value_summaries(customer_summary(transactions)), input_fingerprint(file_listing(spark, path)))
    return value_quantiles(store.read(TABLE), season_groups(F.col("first_purchase_month")),
                           table_basis(data_quality(transactions))).orderBy("group_type", "group_label", "q_percent")
