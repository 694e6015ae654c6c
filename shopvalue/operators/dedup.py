"""Deduplication groups of purchase and refund events.

A purchase with a transaction id forms one group per (user, id); a refund
with an id adds its timestamp and value, so partial refunds of one order stay
separate; everything else groups by event name, user, timestamp and bundle.
The kept row of a group is the one with the largest server offset (a re-sent
copy arrives later), then the latest timestamp; the remaining fields only
break exact ties so the survivor does not depend on row order.

The window keeps the top row per group; Spark plans it as a partial
``WindowGroupLimit`` before the shuffle and a final one after it, so copies of
a hot group are already reduced to one row per map task before they move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP_COLUMNS = ("_g_kind", "_g_user", "_g_id", "_g_ts", "_g_value", "_g_bundle")


def group_columns(user_key: Column, transaction_id: Column) -> list[Column]:
    """The six columns whose combination names a deduplication group."""
    name = F.col("event_name")
    purchase_with_id = (name == "purchase") & transaction_id.isNotNull()
    refund_with_id = (name == "refund") & transaction_id.isNotNull()
    with_id = purchase_with_id | refund_with_id
    refund_amount = F.coalesce(F.col("ecommerce.refund_value_in_usd"),
                               F.col("ecommerce.refund_value"), F.lit(0.0))
    return [
        F.when(purchase_with_id, F.lit("purchase")).when(refund_with_id, F.lit("refund"))
         .otherwise(F.concat(F.lit("other:"), name)).alias("_g_kind"),
        user_key.alias("_g_user"),
        F.when(with_id, transaction_id).alias("_g_id"),
        F.when(~purchase_with_id, F.col("event_timestamp")).alias("_g_ts"),
        F.when(refund_with_id, refund_amount).alias("_g_value"),
        F.when(~with_id, F.coalesce(F.col("event_bundle_sequence_id"), F.lit(-1)))
         .alias("_g_bundle"),
    ]


def _escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|"))


def group_key_text() -> Column:
    """Readable, unambiguous text of the group.

    Parts are joined by ``|`` with backslash and ``|`` escaped inside them;
    refund amounts are written with ten decimals.
    """
    user = _escaped(F.col("_g_user"))
    tid = _escaped(F.col("_g_id"))
    ts = F.col("_g_ts").cast("string")
    return (
        F.when(F.col("_g_kind") == "purchase", F.concat_ws("|", F.lit("purchase"), user, tid))
         .when(F.col("_g_kind") == "refund",
               F.concat_ws("|", F.lit("refund"), user, tid, ts,
                           F.format_string("%.10f", F.col("_g_value"))))
         .otherwise(F.concat_ws("|", _escaped(F.col("event_name")), user, ts,
                                F.col("_g_bundle").cast("string")))
    )


def survivor_values() -> list[Column]:
    """What rows of a group are compared by, in turn; the largest is kept, NULL counts as smallest."""
    ec = "ecommerce."
    return [
        F.coalesce(F.col("event_server_timestamp_offset"), F.lit(0)),
        F.col("event_timestamp"),
        F.coalesce(F.col("event_bundle_sequence_id"), F.lit(-1)),
        F.col("event_date"),
        F.col(ec + "purchase_revenue"),
        F.col(ec + "purchase_revenue_in_usd"),
        F.col(ec + "refund_value"),
        F.col(ec + "refund_value_in_usd"),
        F.col(ec + "total_item_quantity"),
        F.col("_currency"),
        F.col("user_id"),
        F.col("user_pseudo_id"),
        F.col("source_table"),
    ]


def keep_survivors(keyed: DataFrame) -> DataFrame:
    """One row per group: the largest by ``survivor_values``."""
    w = Window.partitionBy(*GROUP_COLUMNS).orderBy(*[v.desc_nulls_last() for v in survivor_values()])
    return (keyed.withColumn("_rank", F.row_number().over(w))
                 .where(F.col("_rank") == 1).drop("_rank"))
