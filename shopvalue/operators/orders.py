"""Orders after the sale: refunds per order, repeat orders, and how purchase
revenue becomes customer value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopvalue.functions.numeric import ratio
from shopvalue.operators.ranking import global_rank
from shopvalue.sources.export import daily_rows

_MONEY = ("gross_revenue_local", "refund_revenue_local", "net_revenue_local",
          "gross_revenue_usd", "refund_revenue_usd", "net_revenue_usd")
_DAY_MICROS = 86_400_000_000


def order_refund_ledger(transactions: DataFrame) -> DataFrame:
    """What each transaction id earned after its refunds.

    Refunds without an order in the history and orders without refunds have a
    row too.  ``unlinked_refund_rows`` are refunds sent without the user id
    that the order carries, which customer value therefore misses.
    """
    purchase = F.col("event_name") == "purchase"
    refund = F.col("event_name") == "refund"
    no_user = F.col("user_id").isNull()
    orders = (transactions.where(F.col("source_transaction_id").isNotNull())
              .groupBy("source_transaction_id").agg(
                  F.count_if(purchase).alias("purchase_rows"),
                  F.count_if(refund).alias("refund_rows"),
                  F.count_if(refund & no_user).alias("_refunds_without_user"),
                  F.count_if(purchase & ~no_user).alias("_purchases_with_user"),
                  F.min(F.when(purchase, F.col("event_date"))).alias("order_date"),
                  F.min(F.when(refund, F.col("event_date"))).alias("first_refund_date"),
                  *[F.sum(c).alias(c) for c in _MONEY]))
    return orders.select(
        "source_transaction_id", "purchase_rows", "refund_rows",
        F.when(F.col("_purchases_with_user") > 0, F.col("_refunds_without_user")).otherwise(F.lit(0))
         .cast("bigint").alias("unlinked_refund_rows"),
        "order_date", "first_refund_date",
        F.datediff("first_refund_date", "order_date").cast("bigint").alias("days_to_first_refund"),
        *_MONEY)


def repeat_order_ladder(transactions: DataFrame) -> DataFrame:
    """Per order number: customers who reached it, who went on, how soon, and what they spent.

    Orders are numbered from one sort over all customers and times, so a
    customer with a large share of all orders is spread over many tasks.  The
    median time to the next order is the value at a known place of a second
    such sort.
    """
    orders = transactions.where((F.col("event_name") == "purchase") & F.col("user_id").isNotNull()).select(
        "user_id", F.unix_micros("event_timestamp").alias("_at"), "gross_revenue_usd")
    placed = global_rank(orders, [F.col("user_id"), F.col("_at"), F.col("gross_revenue_usd")], "_place")
    following = placed.select((F.col("_place") - 1).alias("_place"), F.col("user_id").alias("_next_user"),
                              F.col("_at").alias("_next_at"))
    first = placed.groupBy("user_id").agg(F.min("_place").alias("_first"))
    numbered = (placed.join(following, "_place", "left").join(first, "user_id")
                .select((F.col("_place") - F.col("_first") + 1).alias("order_number"), "gross_revenue_usd",
                        F.when(F.col("_next_user") == F.col("user_id"), F.col("_next_at") - F.col("_at")).alias("_gap")))
    steps = numbered.groupBy("order_number").agg(
        F.count(F.lit(1)).alias("customers"), F.count("_gap").alias("customers_with_next"),
        F.avg("gross_revenue_usd").alias("average_order_value_usd"))

    gaps = global_rank(numbered.where(F.col("_gap").isNotNull()).select("order_number", "_gap"),
                       [F.col("order_number"), F.col("_gap")], "_place")
    middle = gaps.groupBy("order_number").agg(
        (F.min("_place") + F.floor((F.count(F.lit(1)) - 1) / 2)).cast("bigint").alias("_place"))
    medians = gaps.join(middle.select("_place"), "_place").select(
        "order_number", (F.col("_gap") / F.lit(_DAY_MICROS)).alias("median_days_to_next"))
    return steps.join(medians, "order_number", "left").select(
        "order_number", "customers", "customers_with_next",
        ratio("customers_with_next", "customers").alias("next_order_rate"),
        "median_days_to_next", "average_order_value_usd")


def _sum_if(condition: Column, value: str) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col(value))), F.lit(0))


def revenue_bridge(events: DataFrame, transactions: DataFrame) -> DataFrame:
    """Seven lines from the purchase revenue in the raw export to customer value.

    The first six add up to the seventh; the query fails when they do not.
    """
    raw = daily_rows(events).where(F.col("event_name") == "purchase").agg(
        F.count(F.lit(1)).alias("raw_events"),
        F.coalesce(F.sum("ecommerce.purchase_revenue"), F.lit(0.0)).alias("raw_local"),
        F.coalesce(F.sum("ecommerce.purchase_revenue_in_usd"), F.lit(0.0)).alias("raw_usd"))
    users = transactions.groupBy("user_id").agg(
        F.sum("purchase_event").alias("purchases"), F.sum("refund_event").alias("refunds"),
        *[F.sum(c).alias(c) for c in _MONEY])
    anyone = F.lit(True)
    nobody = F.col("user_id").isNull()
    refund_only = ~nobody & (F.col("purchases") == 0)
    customer = ~nobody & (F.col("purchases") > 0)
    groups = {"all": anyone, "nobody": nobody, "refund_only": refund_only, "customer": customer}
    sums = users.agg(*[_sum_if(condition, value).alias(f"{group}_{value}") for group, condition in groups.items()
                       for value in ("purchases", "refunds", *_MONEY)])

    def line(number: int, code: str, count: Column, amount) -> Column:
        return F.struct(F.lit(number).cast("bigint").alias("line_number"), F.lit(code).alias("code"),
                        count.cast("bigint").alias("events"), amount("local").alias("amount_local"),
                        amount("usd").alias("amount_usd"))

    c = F.col
    lines = [
        line(1, "raw_purchases", c("raw_events"), lambda m: c(f"raw_{m}")),
        line(2, "repeated_purchases", c("raw_events") - c("all_purchases"),
             lambda m: c(f"all_gross_revenue_{m}") - c(f"raw_{m}")),
        line(3, "refunds", c("all_refunds"), lambda m: -c(f"all_refund_revenue_{m}")),
        line(4, "purchases_without_user_id", c("nobody_purchases"), lambda m: -c(f"nobody_gross_revenue_{m}")),
        line(5, "refunds_without_user_id", c("nobody_refunds"), lambda m: c(f"nobody_refund_revenue_{m}")),
        line(6, "refund_only_users", c("refund_only_refunds"), lambda m: c(f"refund_only_refund_revenue_{m}")),
        line(7, "customer_value", c("customer_purchases") + c("customer_refunds"),
             lambda m: c(f"customer_net_revenue_{m}")),
    ]

    def adds_up(amount: str) -> Column:
        parts = F.aggregate(F.slice("lines", 1, 6), F.lit(0.0), lambda total, x: total + x[amount])
        room = F.lit(0.01) + F.abs(c("lines")[0][amount]) * 1e-9
        return F.abs(parts - c("lines")[6][amount]) <= room

    checked = (raw.crossJoin(F.broadcast(sums)).select(F.array(*lines).alias("lines"))
               .select(F.when(adds_up("amount_local") & adds_up("amount_usd"), c("lines"))
                        .otherwise(F.raise_error(F.lit("the lines of the revenue bridge do not add up"))).alias("lines")))
    return checked.select(F.inline("lines")).select(
        "line_number", "code", "events", (F.round("amount_local", 2) + 0.0).alias("amount_local"),
        (F.round("amount_usd", 2) + 0.0).alias("amount_usd"))
