"""Runnable jobs: each takes a session and the folder holding the export's
tables (``export_events``, ``shard_catalog``, ``metric_catalog`` as Parquet)
and returns the result DataFrame, lazily where the result allows it.

These are the functions a scheduler or a notebook calls; the operators they
compose live in ``shopvalue.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopvalue.operators import accounts as ac
from shopvalue.operators import attribution as at
from shopvalue.operators import audits as au
from shopvalue.operators import changes as ch
from shopvalue.operators import cohorts as co
from shopvalue.operators import customers as cu
from shopvalue.operators import distribution as di
from shopvalue.operators import funnel as fu
from shopvalue.operators import monthly as mo
from shopvalue.operators import orders as od
from shopvalue.operators import quality as qu
from shopvalue.operators import reports as rp
from shopvalue.operators import restatement as rs
from shopvalue.operators import subtotals as st
from shopvalue.operators import tracking as tr
from shopvalue.operators.transactions import commerce_events
from shopvalue.operators.transactions import transaction_base as _transaction_base
from shopvalue.session import checkpoint_root
from shopvalue.sources import manifest as mf
from shopvalue.sources.export import read_export, read_metric_catalog, read_shard_catalog


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def events(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_export(spark, table_path(source_dir, "export_events"))


def shard_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_shard_catalog(spark, table_path(source_dir, "shard_catalog"))


def metric_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_metric_catalog(spark, table_path(source_dir, "metric_catalog"))


def _kept(rows: DataFrame) -> DataFrame:
    """The rows, computed once and read from the checkpoint folder by what follows.

    Spark matches cached data by plan and path, so a cache would serve old
    rows once new shards arrive; a checkpoint belongs to this call alone.
    """
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


# ---------------------------------------------------------------- customer value

def transaction_base(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicated purchases and refunds of the daily shards."""
    return _transaction_base(events(spark, source_dir))


def _kept_base(spark: SparkSession, source_dir: str) -> DataFrame:
    # The commerce base is a small slice of the export (purchases and refunds)
    # read by several branches of one plan (counts and currencies, customer
    # sums and the analysis end date), so it is kept after its first
    # computation instead of scanning and deduplicating the export twice.
    return _kept(transaction_base(spark, source_dir))


def data_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row coverage report of the commerce base."""
    return qu.data_quality(_kept_base(spark, source_dir))


def _base_and_quality(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    tx = _kept_base(spark, source_dir)
    return tx, qu.data_quality(tx)


def customer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed value per identified customer."""
    return cu.customer_summary(_kept_base(spark, source_dir))


def overall_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row value summary with sketch quantiles."""
    return cu.overall_summary(customer_summary(spark, source_dir))


def overall_summary_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row value summary with exact quantiles."""
    return cu.overall_summary_exact(customer_summary(spark, source_dir))


def ranked_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    tx, quality = _base_and_quality(spark, source_dir)
    return di.ranked_customers(cu.customer_summary(tx), quality)


def ntile_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value rank, decile and percentile group of every customer."""
    return di.ntile_ranking(ranked_customers(spark, source_dir))


def decile_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten value deciles, 1 = highest."""
    return di.decile_summary(ranked_customers(spark, source_dir))


def percentile_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """100 value groups with cumulative shares."""
    return di.percentile_distribution(ranked_customers(spark, source_dir))


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 highest-value customers."""
    tx, quality = _base_and_quality(spark, source_dir)
    return di.top_customers(cu.customer_summary(tx), quality)


def negative_value_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with negative observed value."""
    return di.negative_value_customers(customer_summary(spark, source_dir))


def cohort_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-purchase-month cohorts."""
    return co.cohort_summary(customer_summary(spark, source_dir))


def cohort_retention_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohorts at equal age: active and returned customers, cumulative value."""
    return co.cohort_retention_curve(transaction_base(spark, source_dir))


def cohort_ltv_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort rows with value per customer and return rate at fixed ages."""
    tx, quality = _base_and_quality(spark, source_dir)
    return co.cohort_ltv_matrix(co.cohort_retention_curve(tx), quality)


def reporting_basis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Table and report money basis."""
    return qu.reporting_basis(data_quality(spark, source_dir))


def concentration_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Concentration curve points from the origin."""
    tx, quality = _base_and_quality(spark, source_dir)
    ranked = di.ranked_customers(cu.customer_summary(tx), quality)
    return di.concentration_curve(di.percentile_distribution(ranked), quality)


def decile_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decile chart rows on the report basis."""
    tx, quality = _base_and_quality(spark, source_dir)
    ranked = di.ranked_customers(cu.customer_summary(tx), quality)
    return di.decile_series(di.decile_summary(ranked), quality)


def cohort_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort chart rows on the report basis."""
    tx, quality = _base_and_quality(spark, source_dir)
    return co.cohort_series(co.cohort_summary(cu.customer_summary(tx)), quality)


def approx_customer_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net value at 1%..99%, sketch-based."""
    tx, quality = _base_and_quality(spark, source_dir)
    return di.approx_customer_quantiles(cu.customer_summary(tx), quality)


def order_refund_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each order earned after its refunds."""
    return od.order_refund_ledger(transaction_base(spark, source_dir))


def repeat_order_ladder(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers go on from each order to the next, and how soon."""
    return od.repeat_order_ladder(transaction_base(spark, source_dir))


def revenue_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """From the purchase revenue in the raw export to customer value, line by line."""
    return od.revenue_bridge(events(spark, source_dir), transaction_base(spark, source_dir))


def linked_customer_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer value with purchases made without login credited to the device's account."""
    return ac.linked_customer_value(events(spark, source_dir))


def first_order_source_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer value by the site that led to the first order."""
    rows = events(spark, source_dir)
    return at.first_order_source_value(_kept(at.transactions_with_sessions(rows)), at.session_sources(rows))


# ---------------------------------------------------------------- monthly KPIs

def session_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw event: keys and flags for the monthly traffic work."""
    return mo.session_events(events(spark, source_dir))


def _sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return mo.session_frame(events(spark, source_dir))


def monthly_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly traffic and funnel counts."""
    return mo.monthly_traffic(_sessions(spark, source_dir))


def month_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed days per month and completeness."""
    return mo.month_completeness(_sessions(spark, source_dir))


def _kept_commerce(sessions: DataFrame) -> DataFrame:
    # Deduplicated commerce rows feed both the sums and the buyer counts of a
    # month, so they are kept after their first computation.
    return _kept(mo.kept_commerce(sessions))


def monthly_commerce(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly deduplicated orders, buyers and revenue."""
    return mo.monthly_commerce(_kept_commerce(_sessions(spark, source_dir)))


def repeat_purchasers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly buyers and repeat buyers."""
    return mo.repeat_purchasers(mo.kept_commerce(_sessions(spark, source_dir)))


def new_purchasers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly first-time buyers."""
    return mo.new_purchasers(mo.kept_commerce(_sessions(spark, source_dir)))


def ordered_session_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly funnel of sessions that took the steps in order."""
    return fu.ordered_session_funnel(_sessions(spark, source_dir))


def tracking_break_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which an event of one platform broke off or doubled."""
    return tr.tracking_break_alerts(_sessions(spark, source_dir))


def month_close_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly figures at month end beside those of now."""
    return rs.month_close_restatement(_sessions(spark, source_dir))


def revenue_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, buyers and revenue by month, platform and currency with all subtotals."""
    return st.revenue_subtotals(_kept_commerce(_sessions(spark, source_dir)))


def platform_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly traffic and commerce per platform."""
    sessions = _sessions(spark, source_dir)
    return mo.platform_breakdown(sessions, mo.kept_commerce(sessions))


def _facts(spark: SparkSession, source_dir: str) -> DataFrame:
    sessions = _sessions(spark, source_dir)
    return _facts_of(sessions, sessions)


def _facts_of(sessions: DataFrame, commerce: DataFrame) -> DataFrame:
    kept = _kept_commerce(commerce)
    return mo.monthly_facts(mo.monthly_traffic(sessions), mo.monthly_commerce(kept),
                            mo.repeat_purchasers(kept), mo.new_purchasers(kept))


def _facts_and_quality(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    # The quality row and the monthly tables deduplicate the same purchases and
    # refunds in two ways.  These few rows are read from the export once and kept;
    # only the traffic counts scan it again.
    rows = events(spark, source_dir)
    commerce = _kept(commerce_events(rows))
    quality = qu.data_quality(_kept(_transaction_base(commerce)))
    return _facts_of(mo.session_frame(rows), mo.session_frame(commerce)), quality


def monthly_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 65-column monthly KPI table."""
    return mo.monthly_metrics(_facts(spark, source_dir))


def monthly_audience_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly engagement, bounce and funnel ratios."""
    traffic = monthly_traffic(spark, source_dir)
    return traffic.select("month", *mo.audience_rate_columns()).orderBy("month")


def monthly_commerce_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly buyer conversion and order ratios."""
    return _facts(spark, source_dir).select("month", *mo.commerce_rate_columns()).orderBy("month")


def monthly_revenue_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly order value and revenue per user, buyer and session."""
    return _facts(spark, source_dir).select("month", *mo.revenue_rate_columns()).orderBy("month")


def metric_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly KPIs as month x catalogued metric rows."""
    facts, quality = _facts_and_quality(spark, source_dir)
    return ch.metric_long(mo.monthly_metrics(facts), metric_catalog(spark, source_dir), quality)


def monthly_metric_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month and year-over-year changes of the catalogued metrics."""
    return ch.monthly_metric_changes(metric_long(spark, source_dir))


def reporting_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The month to report."""
    return ch.reporting_month(monthly_traffic(spark, source_dir))


def monthly_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly chart series on the report basis."""
    facts, quality = _facts_and_quality(spark, source_dir)
    return ch.monthly_series(mo.monthly_metrics(facts), quality)


# ---------------------------------------------------------------- reports

def report_headline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline value cards with display text."""
    tx, quality = _base_and_quality(spark, source_dir)
    return rp.report_headline(cu.overall_summary(cu.customer_summary(tx)), quality)


def report_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """KPI cards of the reporting month."""
    facts, quality = _facts_and_quality(spark, source_dir)
    return rp.report_month(mo.monthly_metrics(facts), ch.reporting_month(facts), quality)


def report_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Formatted change table of the reporting month."""
    facts, quality = _facts_and_quality(spark, source_dir)
    monthly = _kept(mo.monthly_metrics(facts))  # one row a month, read by the changes and by the choice of month
    changes = ch.monthly_metric_changes(
        ch.metric_long(monthly, metric_catalog(spark, source_dir), quality))
    return rp.report_changes(changes, ch.reporting_month(monthly), quality)


def insights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Short findings about customer value."""
    tx, quality = _base_and_quality(spark, source_dir)
    customers = cu.customer_summary(tx)
    deciles = di.decile_summary(di.ranked_customers(customers, quality))
    return rp.insights(cu.overall_summary(customers), quality, deciles)


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven-line data quality card."""
    return rp.quality_report(data_quality(spark, source_dir))


# ---------------------------------------------------------------- audits

def param_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parameter values of each daily event."""
    return au.param_lookup(events(spark, source_dir))


def transaction_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplication audit per event name."""
    return au.transaction_dedup(events(spark, source_dir))


def identity_split_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase ids kept under more than one identity."""
    return au.identity_split_transactions(transaction_base(spark, source_dir))


def cross_month_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase duplicates straddling months."""
    return au.cross_month_duplicates(_sessions(spark, source_dir))


def kiosk_device_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: traffic and orders from devices shared by several user ids."""
    sessions = _sessions(spark, source_dir)
    return au.kiosk_device_share(sessions, mo.kept_commerce(sessions))


def refund_only_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identified users with refunds but no purchase."""
    return au.refund_only_users(transaction_base(spark, source_dir))


def currency_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases and gross revenue per raw currency text."""
    return au.currency_breakdown(transaction_base(spark, source_dir))


def revenue_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing and negative values per event name."""
    return au.revenue_anomalies(transaction_base(spark, source_dir))


def export_day_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per calendar day: shard, rows, dated rows and late rows."""
    return au.export_day_coverage(events(spark, source_dir), shard_catalog(spark, source_dir))


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows stored in another day's shard, by lag."""
    return au.late_arrivals(events(spark, source_dir))


def exact_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeated rows per export table, over every column that the export has."""
    return au.exact_duplicate_rows(spark.read.parquet(table_path(source_dir, "export_events")))


def source_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The export tables a run would read; fails when no daily shard is listed."""
    return mf.require_daily_shards(mf.source_manifest(shard_catalog(spark, source_dir)))


def scan_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes the two raw scans would read, per step and in total."""
    source_manifest(spark, source_dir)
    path = table_path(source_dir, "export_events")
    return mf.scan_estimate(events(spark, source_dir), mf.export_files(spark, path))


def approx_monthly_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly distinct users and sessions from HyperLogLog sketches."""
    return mo.approx_monthly_traffic(_sessions(spark, source_dir))
