"""Monthly traffic, funnel and commerce KPIs.

Distinct counts are computed in two levels instead of with ``countDistinct``:
every event is turned into at most four (kind, key) facts, one per identity
it carries (analytics user, session, user id, day); the first aggregation
groups by (month, kind, key) and ORs the condition flags of each key, the
second counts keys per month.  This is exact, shuffles each key once after
map-side combining, and avoids the ``Expand`` that fifteen conditional
distinct aggregates would plan (one copy of every event per aggregate).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopvalue.functions.numeric import ratio
from shopvalue.functions.params import int_or_text, param_value, text_of, wanted_params
from shopvalue.functions.text import clean_id
from shopvalue.operators.dedup import group_columns, keep_survivors
from shopvalue.session import checkpoint_root
from shopvalue.sources.export import daily_rows

UNKNOWN_KEY = "__unknown__"
FUNNEL_STEPS = ("view_item", "add_to_cart", "begin_checkout", "purchase")

SESSION_EVENT_COLUMNS = (
    "event_day", "month", "event_name", "user_id", "user_pseudo_id", "analytics_user_key",
    "ga_session_id", "session_key", "session_engaged", "active_event",
)

TRAFFIC_COLUMNS = (
    "month", "observed_start_date", "observed_end_date", "observed_event_days",
    "is_complete_month", "events", "total_users", "active_users", "identified_users",
    "new_users", "sessions", "engaged_sessions", "view_item_users", "add_to_cart_users",
    "begin_checkout_users", "purchase_users", "view_item_sessions", "add_to_cart_sessions",
    "begin_checkout_sessions", "purchase_sessions",
)

COMMERCE_COLUMNS = (
    "orders", "refund_events", "purchasers", "identified_purchasers", "items_purchased",
    "gross_revenue_local", "refund_revenue_local", "net_revenue_local",
    "gross_revenue_usd", "refund_revenue_usd", "net_revenue_usd",
)


def session_frame(events: DataFrame, daily_only: bool = True) -> DataFrame:
    """Events with a valid date, of daily shards or of all rows, with session and user keys.

    Carries the commerce fields too, for the monthly deduplication.
    """
    day = F.try_to_date(F.col("event_date"), "yyyyMMdd")
    chosen = daily_rows(events) if daily_only else events
    rows = (chosen.withColumn("event_day", day).where(F.col("event_day").isNotNull())
            .withColumn("_params", wanted_params(("ga_session_id", "session_engaged", "currency"))))
    session_id = param_value("ga_session_id", "_params")["int_value"]
    engaged = int_or_text(param_value("session_engaged", "_params"))
    return rows.select(
        *[c for c in rows.columns if c not in ("event_params", "_params")],
        F.trunc("event_day", "MM").alias("month"),
        session_id.alias("ga_session_id"),
        F.concat(F.col("user_pseudo_id"), F.lit("-"), session_id.cast("string")).alias("session_key"),
        F.when(F.col("user_id").isNotNull(), F.concat(F.lit("u:"), F.col("user_id")))
         .when(F.col("user_pseudo_id").isNotNull(), F.concat(F.lit("p:"), F.col("user_pseudo_id")))
         .alias("analytics_user_key"),
        (F.coalesce(engaged, F.lit(0)) == 1).alias("session_engaged"),
        (F.coalesce(F.col("is_active_user"), F.lit(False))
         | (F.col("event_name") == "user_engagement")).alias("active_event"),
        text_of(param_value("currency", "_params")).alias("_currency"),
    )


def session_events(events: DataFrame) -> DataFrame:
    """Per raw event: day, month, session key, prefixed user key, flags."""
    return session_frame(events).select(*SESSION_EVENT_COLUMNS)


def _fact(kind: str, key: Column, *flags: Column) -> Column:
    padded = list(flags) + [F.lit(False)] * (6 - len(flags))
    return F.struct(F.lit(kind).alias("kind"), key.alias("key"),
                    *[f.alias(f"f{i}") for i, f in enumerate(padded)])


def _day_fact() -> Column:
    """The event's day as a fact; its key is the day number since the epoch."""
    return _fact("d", F.unix_date(F.col("event_day")).cast("string"))


def _key_facts(sessions: DataFrame) -> DataFrame:
    name = F.col("event_name")
    step = [name == s for s in FUNNEL_STEPS]
    facts = F.array(
        _day_fact(),
        _fact("u", F.col("analytics_user_key"), F.col("active_event"),
              name.isin("first_visit", "first_open"), *step),
        _fact("s", F.col("session_key"), F.col("session_engaged"), *step),
        _fact("i", F.col("user_id")),
    )
    return (sessions.select("month", F.explode(facts).alias("fact"))
            .where(F.col("fact.key").isNotNull()))


def month_calendar_columns() -> list[Column]:
    """Completeness columns from observed start, end and day count."""
    month_end = F.last_day("month")
    return [
        (F.col("observed_event_days") == F.dayofmonth(month_end))
        & (F.col("observed_start_date") == F.col("month"))
        & (F.col("observed_end_date") == month_end)
    ]


def key_facts(sessions: DataFrame) -> DataFrame:
    """First level: one row per (month, kind, key) with its row count and
    condition flags ORed.  Kinds: d = day, u = analytics user, s = session,
    i = user id."""
    return merge_key_facts(_key_facts(sessions).select(
        "month", F.col("fact.kind").alias("kind"), F.col("fact.key").alias("key"),
        F.lit(1).cast("bigint").alias("rows"), *[F.col(f"fact.f{i}").alias(f"f{i}") for i in range(6)]))


def merge_key_facts(facts: DataFrame) -> DataFrame:
    """Combine key facts of the same (month, kind, key)."""
    return facts.groupBy("month", "kind", "key").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        *[F.bool_or(F.col(f"f{i}")).alias(f"f{i}") for i in range(6)])


def traffic_from_key_facts(per_key: DataFrame) -> DataFrame:
    """Second level: count keys per month."""
    kind = F.col("kind")
    day = kind == "d"
    user = kind == "u"
    session = kind == "s"
    counts = per_key.groupBy("month").agg(
        F.date_from_unix_date(F.min(F.when(day, F.col("key").cast("int")))).alias("observed_start_date"),
        F.date_from_unix_date(F.max(F.when(day, F.col("key").cast("int")))).alias("observed_end_date"),
        F.count_if(day).alias("observed_event_days"),
        F.coalesce(F.sum(F.when(day, F.col("rows"))), F.lit(0)).cast("bigint").alias("events"),
        F.count_if(user).alias("total_users"),
        F.count_if(user & F.col("f0")).alias("active_users"),
        F.count_if(kind == "i").alias("identified_users"),
        F.count_if(user & F.col("f1")).alias("new_users"),
        F.count_if(session).alias("sessions"),
        F.count_if(session & F.col("f0")).alias("engaged_sessions"),
        *[F.count_if(user & F.col(f"f{i + 2}")).alias(f"{s}_users")
          for i, s in enumerate(FUNNEL_STEPS)],
        *[F.count_if(session & F.col(f"f{i + 1}")).alias(f"{s}_sessions")
          for i, s in enumerate(FUNNEL_STEPS)],
    )
    complete = month_calendar_columns()[0].alias("is_complete_month")
    return counts.select("*", complete).select(*TRAFFIC_COLUMNS)


def monthly_traffic(sessions: DataFrame) -> DataFrame:
    """Traffic and funnel counts per month, distinct counts in two levels."""
    return traffic_from_key_facts(key_facts(sessions))


def month_completeness(sessions: DataFrame) -> DataFrame:
    """Observed days per month and whether every calendar day has an event."""
    days = sessions.groupBy("month", "event_day").agg(F.count(F.lit(1)).alias("_n"))
    per_month = days.groupBy("month").agg(
        F.min("event_day").alias("observed_start_date"),
        F.max("event_day").alias("observed_end_date"),
        F.count(F.lit(1)).alias("observed_event_days"),
    )
    in_month = F.dayofmonth(F.last_day("month")).cast("bigint")
    return per_month.select(
        "month", "observed_start_date", "observed_end_date", "observed_event_days",
        in_month.alias("days_in_month"),
        (in_month - F.col("observed_event_days")).alias("missing_days"),
        month_calendar_columns()[0].alias("is_complete_month"),
    )


def keyed_commerce(sessions: DataFrame) -> DataFrame:
    """Purchases and refunds with their deduplication groups by the prefixed user key."""
    rows = (sessions.where(F.col("event_name").isin("purchase", "refund"))
            .withColumn("_transaction_id", clean_id(F.col("ecommerce.transaction_id"))))
    user = F.coalesce(F.col("analytics_user_key"), F.lit(UNKNOWN_KEY))
    return rows.select("*", *group_columns(user, F.col("_transaction_id")))


def kept_commerce(sessions: DataFrame) -> DataFrame:
    """Deduplicated purchases and refunds keyed by the prefixed user key.

    Same groups and survivor rule as the commerce base, with the analytics
    user key in place of the raw user; each group counts once, in the month
    of its kept row.
    """
    return keep_survivors(keyed_commerce(sessions))


def monthly_commerce(kept: DataFrame) -> DataFrame:
    """Orders, refunds, buyers, items and revenue per month."""
    purchase = F.col("event_name") == "purchase"
    refund = F.col("event_name") == "refund"

    def amount(cond: Column, field: str) -> Column:
        return F.sum(F.when(cond, F.coalesce(F.col(f"ecommerce.{field}"), F.lit(0.0)))
                      .otherwise(F.lit(0.0)))

    sums = kept.groupBy("month").agg(
        F.count_if(purchase).alias("orders"),
        F.count_if(refund).alias("refund_events"),
        amount(purchase, "total_item_quantity").cast("double").alias("items_purchased"),
        amount(purchase, "purchase_revenue").alias("gross_revenue_local"),
        amount(refund, "refund_value").alias("refund_revenue_local"),
        amount(purchase, "purchase_revenue_in_usd").alias("gross_revenue_usd"),
        amount(refund, "refund_value_in_usd").alias("refund_revenue_usd"),
    )
    facts = F.array(_buyer_fact("k", F.col("analytics_user_key")), _buyer_fact("i", F.col("user_id")))
    buyers = (kept.where(purchase)
              .select("month", F.explode(F.filter(facts, lambda f: f["key"].isNotNull())).alias("b"))
              .groupBy("month", F.col("b.kind").alias("kind"), F.col("b.key").alias("key")).count()
              .groupBy("month").agg(F.count_if(F.col("kind") == "k").alias("purchasers"),
                                    F.count_if(F.col("kind") == "i").alias("identified_purchasers")))
    return (sums.join(buyers, "month", "left")
            .select("month", "orders", "refund_events",
                    F.coalesce("purchasers", F.lit(0)).alias("purchasers"),
                    F.coalesce("identified_purchasers", F.lit(0)).alias("identified_purchasers"),
                    "items_purchased", "gross_revenue_local", "refund_revenue_local",
                    (F.col("gross_revenue_local") - F.col("refund_revenue_local")).alias("net_revenue_local"),
                    "gross_revenue_usd", "refund_revenue_usd",
                    (F.col("gross_revenue_usd") - F.col("refund_revenue_usd")).alias("net_revenue_usd")))


def _buyer_fact(kind: str, key: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), key.alias("key"))


def repeat_purchasers(kept: DataFrame) -> DataFrame:
    """Per month: buyers, and buyers with two or more kept purchases."""
    per_buyer = (kept.where((F.col("event_name") == "purchase") & F.col("analytics_user_key").isNotNull())
                 .groupBy("month", "analytics_user_key").agg(F.count(F.lit(1)).alias("_orders")))
    return per_buyer.groupBy("month").agg(
        F.count(F.lit(1)).alias("purchasers"),
        F.count_if(F.col("_orders") >= 2).alias("repeat_purchasers"),
    )


def new_purchasers(kept: DataFrame) -> DataFrame:
    """Per month: buyers whose first kept purchase in the whole history is then."""
    first = (kept.where((F.col("event_name") == "purchase") & F.col("analytics_user_key").isNotNull())
             .groupBy("analytics_user_key").agg(F.min("month").alias("month")))
    return first.groupBy("month").agg(F.count(F.lit(1)).alias("new_purchasers"))


def monthly_facts(traffic: DataFrame, commerce: DataFrame, repeat: DataFrame,
                  new: DataFrame) -> DataFrame:
    """Traffic months with commerce counts joined, 0 where a month has none.

    Every side has one row per calendar month, a size bounded by the
    calendar rather than by the data, so these joins are broadcast.
    """
    joined = (traffic
              .join(F.broadcast(commerce), "month", "left")
              .join(F.broadcast(repeat.select("month", "repeat_purchasers")), "month", "left")
              .join(F.broadcast(new), "month", "left"))
    zero_fill = {c: 0 for c in ("orders", "refund_events", "purchasers", "identified_purchasers",
                                "repeat_purchasers", "new_purchasers")}
    zero_fill.update({c: 0.0 for c in ("items_purchased", "gross_revenue_local", "refund_revenue_local",
                                       "net_revenue_local", "gross_revenue_usd", "refund_revenue_usd",
                                       "net_revenue_usd")})
    return joined.fillna(zero_fill)


def audience_rate_columns() -> list[Column]:
    engagement = ratio("engaged_sessions", "sessions")
    return [
        engagement.alias("engagement_rate"),
        (F.lit(1.0) - engagement).alias("bounce_rate"),
        ratio("new_users", "active_users").alias("new_user_rate"),
        ratio("sessions", "active_users").alias("sessions_per_active_user"),
        ratio("events", "active_users").alias("events_per_active_user"),
        ratio("purchase_sessions", "sessions").alias("purchase_session_rate"),
        ratio("view_item_sessions", "sessions").alias("view_item_session_rate"),
        ratio("add_to_cart_sessions", "sessions").alias("add_to_cart_session_rate"),
        ratio("begin_checkout_sessions", "sessions").alias("begin_checkout_session_rate"),
        ratio("add_to_cart_users", "view_item_users").alias("view_to_cart_user_rate"),
        ratio("begin_checkout_users", "add_to_cart_users").alias("cart_to_checkout_user_rate"),
        ratio("purchase_users", "begin_checkout_users").alias("checkout_to_purchase_user_rate"),
        ratio("purchase_users", "view_item_users").alias("purchase_to_view_user_rate"),
    ]


def commerce_rate_columns() -> list[Column]:
    return [
        ratio("purchasers", "active_users").alias("purchaser_rate"),
        ratio("identified_purchasers", "identified_users").alias("identified_purchaser_rate"),
        ratio("orders", "purchasers").alias("purchase_frequency"),
        ratio("repeat_purchasers", "purchasers").alias("repeat_purchaser_rate"),
        ratio("new_purchasers", "purchasers").alias("new_purchaser_rate"),
        ratio("items_purchased", "orders").alias("items_per_order"),
        ratio("refund_events", "orders").alias("refund_event_rate"),
    ]


def revenue_rate_columns() -> list[Column]:
    out = []
    for b in ("local", "usd"):
        out += [
            ratio(f"gross_revenue_{b}", "orders").alias(f"average_order_value_{b}"),
            ratio(f"net_revenue_{b}", "orders").alias(f"net_average_order_value_{b}"),
            ratio(f"net_revenue_{b}", "active_users").alias(f"ecommerce_arpu_{b}"),
            ratio(f"net_revenue_{b}", "purchasers").alias(f"ecommerce_arppu_{b}"),
            ratio(f"net_revenue_{b}", "sessions").alias(f"revenue_per_session_{b}"),
            ratio(f"refund_revenue_{b}", f"gross_revenue_{b}").alias(f"refund_value_share_{b}"),
        ]
    return out


MONTHLY_METRIC_COLUMNS = TRAFFIC_COLUMNS + (
    "orders", "refund_events", "purchasers", "identified_purchasers", "repeat_purchasers",
    "new_purchasers", "items_purchased", "gross_revenue_local", "refund_revenue_local",
    "net_revenue_local", "gross_revenue_usd", "refund_revenue_usd", "net_revenue_usd",
)


def monthly_metrics(facts: DataFrame) -> DataFrame:
    """The 65-column monthly KPI table: 33 counts and sums, 32 ratios."""
    return facts.select(*MONTHLY_METRIC_COLUMNS, *audience_rate_columns(),
                        *commerce_rate_columns(), *revenue_rate_columns())


def monthly_metrics_from_events(events: DataFrame, daily_only: bool = True) -> DataFrame:
    """The KPI table from raw events.

    The deduplicated purchases and refunds feed three counts, so they are
    written once to the checkpoint folder; all other events are read once.
    """
    checkpoint_root(events.sparkSession)
    sessions = session_frame(events, daily_only)
    kept = kept_commerce(sessions).checkpoint()
    facts = monthly_facts(monthly_traffic(sessions), monthly_commerce(kept),
                          repeat_purchasers(kept), new_purchasers(kept))
    return monthly_metrics(facts)


#: Sketches of 2**15 buckets: a standard error of about 0.5%, and near-exact counts of small groups.
SKETCH_LOG_BUCKETS = 15


def approx_monthly_traffic(sessions: DataFrame, log_buckets: int = SKETCH_LOG_BUCKETS) -> DataFrame:
    """Monthly distinct counts from HyperLogLog sketches, one pass, no
    per-key shuffle; events and observed days stay exact."""
    name = F.col("event_name")
    user, session = F.col("analytics_user_key"), F.col("session_key")

    def approx(c: Column) -> Column:
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, log_buckets)), F.lit(0)).cast("bigint")

    days = sessions.groupBy("month", "event_day").agg(F.count(F.lit(1)).alias("_n"))
    exact = days.groupBy("month").agg(F.sum("_n").cast("bigint").alias("events"),
                                      F.count(F.lit(1)).alias("observed_event_days"))
    sketches = sessions.groupBy("month").agg(
        approx(user).alias("total_users"),
        approx(F.when(F.col("active_event"), user)).alias("active_users"),
        approx(F.col("user_id")).alias("identified_users"),
        approx(F.when(name.isin("first_visit", "first_open"), user)).alias("new_users"),
        approx(session).alias("sessions"),
        approx(F.when(F.col("session_engaged"), session)).alias("engaged_sessions"),
        approx(F.when(name == "view_item", user)).alias("view_item_users"),
        approx(F.when(name == "purchase", user)).alias("purchase_users"),
        approx(F.when(name == "view_item", session)).alias("view_item_sessions"),
        approx(F.when(name == "purchase", session)).alias("purchase_sessions"),
    )
    return (exact.join(sketches, "month")
            .select("month", "events", "observed_event_days", "total_users", "active_users",
                    "identified_users", "new_users", "sessions", "engaged_sessions",
                    "view_item_users", "purchase_users", "view_item_sessions", "purchase_sessions"))


UNKNOWN_PLATFORM = "UNKNOWN"

PLATFORM_COLUMNS = (
    "month", "platform", "events", "users", "active_users", "sessions", "engaged_sessions",
    "engagement_rate", "orders", "refund_events", "purchasers", "purchaser_rate",
    "gross_revenue_local", "net_revenue_local", "gross_revenue_usd", "net_revenue_usd",
    "event_share", "order_share", "net_revenue_share_local", "net_revenue_share_usd",
)


def platform_breakdown(sessions: DataFrame, kept: DataFrame) -> DataFrame:
    """Traffic and deduplicated commerce per month and platform.

    Users and sessions are distinct within a platform: someone using the web
    and the app counts once on each.  Shares are of the month's totals over
    all platforms.  Distinct counts use the same two levels as the monthly
    traffic, with the platform added to the group.
    """
    platform = F.coalesce(F.col("platform"), F.lit(UNKNOWN_PLATFORM)).alias("platform")

    def fact(kind: str, key: Column, flag: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), key.alias("key"), flag.alias("flag"))

    facts = F.array(
        fact("d", F.unix_date(F.col("event_day")).cast("string"), F.lit(False)),
        fact("u", F.col("analytics_user_key"), F.col("active_event")),
        fact("s", F.col("session_key"), F.col("session_engaged")),
    )
    per_key = (sessions.select("month", platform, F.explode(facts).alias("f"))
               .where(F.col("f.key").isNotNull())
               .groupBy("month", "platform", F.col("f.kind").alias("kind"), F.col("f.key").alias("key"))
               .agg(F.count(F.lit(1)).alias("rows"), F.bool_or(F.col("f.flag")).alias("flag")))
    kind = F.col("kind")
    traffic = per_key.groupBy("month", "platform").agg(
        F.coalesce(F.sum(F.when(kind == "d", F.col("rows"))), F.lit(0)).cast("bigint").alias("events"),
        F.count_if(kind == "u").alias("users"),
        F.count_if((kind == "u") & F.col("flag")).alias("active_users"),
        F.count_if(kind == "s").alias("sessions"),
        F.count_if((kind == "s") & F.col("flag")).alias("engaged_sessions"),
    )

    purchase = F.col("event_name") == "purchase"
    refund = F.col("event_name") == "refund"

    def amount(cond: Column, field: str) -> Column:
        return F.sum(F.when(cond, F.coalesce(F.col(f"ecommerce.{field}"), F.lit(0.0))).otherwise(F.lit(0.0)))

    # Per buyer first, so buyer counts and sums come from one aggregation.
    per_buyer = kept.groupBy("month", platform, "analytics_user_key").agg(
        F.count_if(purchase).alias("orders"),
        F.count_if(refund).alias("refund_events"),
        amount(purchase, "purchase_revenue").alias("gross_revenue_local"),
        amount(refund, "refund_value").alias("refund_revenue_local"),
        amount(purchase, "purchase_revenue_in_usd").alias("gross_revenue_usd"),
        amount(refund, "refund_value_in_usd").alias("refund_revenue_usd"),
    )
    commerce = per_buyer.groupBy("month", "platform").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("refund_events").cast("bigint").alias("refund_events"),
        F.count_if(F.col("analytics_user_key").isNotNull() & (F.col("orders") > 0)).alias("purchasers"),
        (F.sum("gross_revenue_local") - F.sum("refund_revenue_local")).alias("net_revenue_local"),
        F.sum("gross_revenue_local").alias("gross_revenue_local"),
        (F.sum("gross_revenue_usd") - F.sum("refund_revenue_usd")).alias("net_revenue_usd"),
        F.sum("gross_revenue_usd").alias("gross_revenue_usd"),
    )
    joined = traffic.join(commerce, ["month", "platform"], "left").fillna(
        {"orders": 0, "refund_events": 0, "purchasers": 0, "gross_revenue_local": 0.0,
         "net_revenue_local": 0.0, "gross_revenue_usd": 0.0, "net_revenue_usd": 0.0})
    # At most one row per month and platform.
    in_month = Window.partitionBy("month")
    return joined.select(
        "*",
        ratio("engaged_sessions", "sessions").alias("engagement_rate"),
        ratio("purchasers", "active_users").alias("purchaser_rate"),
        ratio("events", F.sum("events").over(in_month)).alias("event_share"),
        ratio("orders", F.sum("orders").over(in_month)).alias("order_share"),
        ratio("net_revenue_local", F.sum("net_revenue_local").over(in_month)).alias("net_revenue_share_local"),
        ratio("net_revenue_usd", F.sum("net_revenue_usd").over(in_month)).alias("net_revenue_share_usd"),
    ).select(*PLATFORM_COLUMNS)
