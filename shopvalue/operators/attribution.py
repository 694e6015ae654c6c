"""Customer value by the site that led to the first order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopvalue.functions.numeric import ratio
from shopvalue.functions.params import param_int, param_value
from shopvalue.operators.customers import customer_sums
from shopvalue.operators.dedup import keep_survivors
from shopvalue.operators.monthly import session_frame
from shopvalue.operators.transactions import keyed_commerce_rows, shape_transactions


def url_host(url: Column) -> Column:
    """The host between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, in lower case; NULL without one."""
    return F.nullif(F.lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def transactions_with_sessions(events: DataFrame) -> DataFrame:
    """The commerce base with the session key of each kept row."""
    key = F.concat("user_pseudo_id", F.lit("-"), param_int("ga_session_id").cast("string"))
    rows = keyed_commerce_rows(events).withColumn("_session_key", key).drop("event_params")
    return shape_transactions(keep_survivors(rows), F.col("_session_key").alias("session_key"))


def session_sources(events: DataFrame) -> DataFrame:
    """(session_key, source): the first outside address that each session came from.

    One minimum per session, so the events of a long one meet already reduced.
    """
    host = url_host(param_value("page_referrer")["string_value"])
    keyed = events.withColumn("_host", host).where(F.col("_host").isNotNull())
    seen = session_frame(keyed).where(F.col("session_key").isNotNull())
    return seen.groupBy("session_key").agg(F.min(F.struct("event_timestamp", "_host"))["_host"].alias("source"))


def first_order_source_value(transactions: DataFrame, sources: DataFrame) -> DataFrame:
    """Customers, orders and net revenue by the source of the customer's first order.

    ``transactions`` is the commerce base with session keys.  The first order
    is the earliest purchase, at equal times that of the smallest session key.
    """
    purchase = (F.col("event_name") == "purchase") & F.col("user_id").isNotNull()
    order = F.struct("event_timestamp", F.col("session_key").isNull().alias("unknown"), "session_key")
    first = transactions.where(purchase).groupBy("user_id").agg(F.min(order)["session_key"].alias("session_key"))
    value = customer_sums(transactions).join(first, "user_id").join(sources, "session_key", "left")
    return value.groupBy("source").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("order_count") >= 2).alias("repeat_customers"),
        F.sum("order_count").alias("orders"), F.sum("net_revenue_local").alias("net_revenue_local"),
        F.sum("net_revenue_usd").alias("net_revenue_usd"),
    ).withColumn("average_value_usd", ratio("net_revenue_usd", "customers")).orderBy(F.desc("customers"), "source")
