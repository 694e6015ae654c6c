"""The nine-table refresh: raw export to all output tables, in dependency order.

Steps and their inputs::

    events -> transaction_base -> data_quality, customer_summary
    customer_summary -> overall_summary, cohort_summary
    customer_summary + data_quality -> decile_summary, percentile_distribution
    events -> monthly_metrics;  monthly_metrics + data_quality -> monthly_metric_changes

Every step reads its inputs back from the published tables, so each table's
lineage starts at a written file: a lost executor recomputes from there, not
from the raw scan.  A step's fingerprint combines the raw input's file
listing with the fingerprints of the tables it reads; a restarted run skips
steps whose published fingerprint still matches and rebuilds the rest.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopvalue.operators import changes as ch
from shopvalue.operators import cohorts as co
from shopvalue.operators import customers as cu
from shopvalue.operators import distribution as di
from shopvalue.operators import monthly as mo
from shopvalue.operators import quality as qu
from shopvalue.operators import reports as rp
from shopvalue.operators.transactions import transaction_base
from shopvalue.plans.store import EmptyResult, TableStore, file_listing, input_fingerprint
from shopvalue.session import checkpoint_root
from shopvalue.sources.export import latest_shards, read_export, read_metric_catalog, read_shard_catalog
from shopvalue.sources.manifest import require_daily_shards, source_manifest

# Bump when a step's logic changes, so resumed runs rebuild its table.
LOGIC_VERSION = "1"

BASE_TABLES = ("transaction_base", "data_quality")
VALUE_TABLES = ("customer_summary", "overall_summary", "decile_summary", "percentile_distribution")
COHORT_TABLES = ("cohort_summary",)
MONTHLY_TABLES = ("monthly_metrics", "monthly_metric_changes")
ALL_TABLES = BASE_TABLES + VALUE_TABLES + COHORT_TABLES + MONTHLY_TABLES


class MissingPrerequisite(RuntimeError):
    """A step needs a table an earlier step has not published."""


@dataclass(frozen=True)
class Source:
    """Where the export's tables live, and which of their rows count.

    Rows of all daily shards count, or those of the ``last_days`` only.  With
    ``one_table`` the events are a single table of which every row counts.
    """

    events_path: str
    metric_catalog_path: str | None = None
    shard_catalog_path: str | None = None
    one_table: bool = False
    last_days: int | None = None

    @classmethod
    def folder(cls, source_dir: str) -> "Source":
        d = source_dir.rstrip("/")
        return cls(f"{d}/export_events.parquet", f"{d}/metric_catalog.parquet",
                   f"{d}/shard_catalog.parquet")


@dataclass(frozen=True)
class Step:
    name: str
    inputs: tuple[str, ...]
    reads_events: bool
    build: Callable[["Run"], DataFrame]
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    require_rows: bool = False


class Run:
    """One refresh over a source into a store."""

    def __init__(self, spark: SparkSession, source: Source, store: TableStore):
        self.spark = spark
        self.source = source
        self.store = store
        self._events: DataFrame | None = None
        self._events_fp: str | None = None
        self._ranked: DataFrame | None = None

    def events(self) -> DataFrame:
        """The chosen rows; the range of days is settled once for the whole run."""
        if self._events is None:
            events = read_export(self.spark, self.source.events_path, self.source.one_table)
            self._events = latest_shards(events, self.source.last_days) if self.source.last_days else events
        return self._events

    def table(self, name: str) -> DataFrame:
        return self.store.read(name)

    def events_fingerprint(self) -> str:
        if self._events_fp is None:
            parts = [f"{self.source.one_table}-{self.source.last_days}",
                     input_fingerprint(file_listing(self.spark, self.source.events_path))]
            if self.source.metric_catalog_path:
                parts.append(input_fingerprint(file_listing(self.spark, self.source.metric_catalog_path)))
            self._events_fp = "/".join(parts)
        return self._events_fp

    def ranked(self) -> DataFrame:
        """Customers ranked once, shared by the decile and percentile steps."""
        if self._ranked is None:
            self._ranked = di.ranked_customers(self.table("customer_summary"), self.table("data_quality"))
        return self._ranked

    def fingerprint(self, step: Step) -> str:
        parts = [LOGIC_VERSION, step.name]
        if step.reads_events:
            parts.append(self.events_fingerprint())
        for dep in step.inputs:
            marker = self.store.published(dep)
            parts.append(marker.fingerprint if marker else f"missing:{uuid.uuid4().hex}")
        return hashlib.sha256("|".join(parts).encode()).hexdigest()[:32]


def _monthly_changes(run: Run) -> DataFrame:
    catalog = read_metric_catalog(run.spark, run.source.metric_catalog_path)
    return ch.monthly_metric_changes(
        ch.metric_long(run.table("monthly_metrics"), catalog, run.table("data_quality")))


STEPS: dict[str, Step] = {s.name: s for s in (
    Step("transaction_base", (), True, lambda r: transaction_base(r.events(), not r.source.one_table),
         partition_by=("event_date",), cluster_by=("user_id", "event_name")),
    Step("data_quality", ("transaction_base",), False,
         lambda r: qu.data_quality(r.table("transaction_base"))),
    Step("customer_summary", ("transaction_base",), False,
         lambda r: cu.customer_summary(r.table("transaction_base")),
         cluster_by=("repeat_customer", "user_id"), require_rows=True),
    Step("overall_summary", ("customer_summary",), False,
         lambda r: cu.overall_summary(r.table("customer_summary"))),
    Step("decile_summary", ("customer_summary", "data_quality"), False,
         lambda r: di.decile_summary(r.ranked())),
    Step("percentile_distribution", ("customer_summary", "data_quality"), False,
         lambda r: di.percentile_distribution(r.ranked())),
    Step("cohort_summary", ("customer_summary",), False,
         lambda r: co.cohort_summary(r.table("customer_summary")), partition_by=("cohort_month",),
         require_rows=True),
    Step("monthly_metrics", (), True,
         lambda r: mo.monthly_metrics_from_events(r.events(), not r.source.one_table),
         partition_by=("month",), require_rows=True),
    Step("monthly_metric_changes", ("monthly_metrics", "data_quality"), True, _monthly_changes,
         partition_by=("month",)),
)}


def validate_source(spark: SparkSession, source: Source) -> None:
    """Fail before any write when the export is unusable."""
    if source.shard_catalog_path:
        require_daily_shards(source_manifest(read_shard_catalog(spark, source.shard_catalog_path)))
    read_export(spark, source.events_path, source.one_table)


def default_output(spark: SparkSession) -> str:
    """A new folder for this run's tables under the shared checkpoint folder."""
    configured = spark.conf.get("shopvalue.output.dir", None)
    if configured:
        return configured
    return f"{checkpoint_root(spark)}/shopvalue-tables-{uuid.uuid4().hex}"


def run_steps(spark: SparkSession, source: Source, output_dir: str, steps: Iterable[str],
              resume: bool = False) -> DataFrame:
    """Build the named steps in dependency order.

    With ``resume``, a step whose published fingerprint matches the current
    inputs is kept as it is.  Returns (table_name, rows) of the steps' tables.
    """
    store = TableStore(spark, output_dir)
    run = Run(spark, source, store)
    wanted = [s for s in ALL_TABLES if s in set(steps)]
    results = []
    for name in wanted:
        step = STEPS[name]
        for dep in step.inputs:
            if not store.exists(dep):
                raise MissingPrerequisite(f"{name} needs {dep}: build it first")
        fp = run.fingerprint(step)
        marker = store.published(name) if resume else None
        if marker is None or marker.fingerprint != fp:
            marker = store.write(name, step.build(run), fp, step.partition_by, step.cluster_by,
                                 step.require_rows, run.events_fingerprint())
        results.append((name, marker.rows))
    return spark.createDataFrame(results, "table_name string, rows bigint")


def base_tables_build(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build the commerce base and its quality row from the daily shards."""
    source = Source.folder(source_dir)
    validate_source(spark, source)
    return run_steps(spark, source, output_dir or default_output(spark), BASE_TABLES)


def customer_value_analysis(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """Customer value, summary, deciles and percentiles from the base tables.

    Fails, writing nothing, when the base or quality table is missing, and
    fails when no customer exists.
    """
    store = TableStore(spark, output_dir)
    for dep in BASE_TABLES:
        if not store.exists(dep):
            raise MissingPrerequisite(f"{dep} is missing under {output_dir}: run base_tables_build first")
    return run_steps(spark, Source.folder(source_dir), output_dir, VALUE_TABLES)


def cohort_analysis(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """The first-purchase-month cohort table from customer value."""
    if not TableStore(spark, output_dir).exists("customer_summary"):
        raise MissingPrerequisite("customer_summary is missing: run customer_value_analysis first")
    return run_steps(spark, Source.folder(source_dir), output_dir, COHORT_TABLES)


def monthly_performance_analysis(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """Monthly KPIs and their changes (second raw scan), then the reporting month."""
    store = TableStore(spark, output_dir)
    if not store.exists("data_quality"):
        raise MissingPrerequisite("data_quality is missing: run base_tables_build first")
    written = run_steps(spark, Source.folder(source_dir), output_dir, MONTHLY_TABLES)
    return written


def reporting_month_of(spark: SparkSession, output_dir: str) -> DataFrame:
    return ch.reporting_month(TableStore(spark, output_dir).read("monthly_metrics"))


def full_refresh_run(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """All nine tables from the raw export, replacing earlier outputs."""
    source = Source.folder(source_dir)
    validate_source(spark, source)
    return run_steps(spark, source, output_dir or default_output(spark), ALL_TABLES)


def resumed_refresh_run(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Finish a refresh that stopped part-way: complete, current tables are
    kept; missing, half-written or stale ones are rebuilt."""
    source = Source.folder(source_dir)
    validate_source(spark, source)
    return run_steps(spark, source, output_dir or default_output(spark), ALL_TABLES, resume=True)


def single_table_refresh(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                         table: str = "export_events") -> DataFrame:
    """All nine tables from one table given by its exact name, every row of it.

    Returns headline columns of the monthly table that was written.
    """
    folder = Source.folder(source_dir)
    source = replace(folder, events_path=f"{source_dir.rstrip('/')}/{table}.parquet",
                     shard_catalog_path=None, one_table=True)
    validate_source(spark, source)
    output = output_dir or default_output(spark)
    run_steps(spark, source, output, ALL_TABLES)
    return TableStore(spark, output).read("monthly_metrics").select(
        "month", "is_complete_month", "events", "total_users", "sessions", "orders", "purchasers",
        "net_revenue_local", "net_revenue_usd")


def trailing_year_refresh(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                          days: int = 365) -> DataFrame:
    """All nine tables from the daily shards of the latest ``days`` days.

    Everything is as seen within these shards: first purchases, new buyers
    and recency too.  Returns headline columns of the customer table written.
    """
    source = replace(Source.folder(source_dir), shard_catalog_path=None, last_days=days)
    validate_source(spark, source)
    output = output_dir or default_output(spark)
    run_steps(spark, source, output, ALL_TABLES)
    return TableStore(spark, output).read("customer_summary").select(
        "user_id", "first_purchase_date", "last_purchase_date", "days_since_last_purchase",
        "order_count", "refund_event_count", "net_revenue_local", "net_revenue_usd")


DASHBOARD_INPUTS = ("data_quality", "overall_summary", "decile_summary", "percentile_distribution",
                    "cohort_summary", "monthly_metrics", "monthly_metric_changes")


#: All data sets of the dashboard are published as one table with a folder for each.
DASHBOARD = "dashboard_data"


class MixedRefresh(RuntimeError):
    """Tables that belong together were built from different states of the export."""


def dashboard_data(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """One data set of the dashboard as last published."""
    marker = TableStore(spark, output_dir).published(DASHBOARD)
    if marker is None:
        raise FileNotFoundError(f"no dashboard data under {output_dir}")
    return spark.read.parquet(f"{marker.path}/{name}")


def dashboard_data_build(spark: SparkSession, output_dir: str) -> DataFrame:
    """Write the nine data sets behind the dashboard from the tables built before.

    Fails, writing nothing, when one of these tables is missing or empty, or
    when they stem from different refreshes.  The data sets are published
    together once all are written, so a stopped run leaves the earlier ones.
    Returns the rows of each data set and the month that the dashboard reports.
    """
    store = TableStore(spark, output_dir)
    markers = {name: store.published(name) for name in DASHBOARD_INPUTS}
    lacking = [name for name, marker in markers.items() if marker is None or marker.rows == 0]
    if lacking:
        raise MissingPrerequisite(f"missing or empty under {output_dir}: {', '.join(lacking)}")
    if len({marker.source for marker in markers.values()}) > 1:
        raise MixedRefresh(f"the tables under {output_dir} stem from different refreshes: run them all again")
    quality, summary, deciles, percentiles, cohorts, monthly, changes = (
        spark.read.parquet(markers[name].path) for name in DASHBOARD_INPUTS)
    month = ch.reporting_month(monthly)
    data_sets = {
        "report_headline": rp.report_headline(summary, quality),
        "insights": rp.insights(summary, quality, deciles),
        "decile_series": di.decile_series(deciles, quality),
        "concentration_curve": di.concentration_curve(percentiles, quality),
        "report_month": rp.report_month(monthly, month, quality),
        "monthly_series": ch.monthly_series(monthly, quality),
        "report_changes": rp.report_changes(changes, month, quality),
        "cohort_series": co.cohort_series(cohorts, quality),
        "quality_report": rp.quality_report(quality),
    }
    folder = f"{store.root}/{DASHBOARD}/_version={uuid.uuid4().hex}"
    written = []
    for name, rows in data_sets.items():
        rows.write.parquet(f"{folder}/{name}")
        written.append((name, spark.read.parquet(f"{folder}/{name}").count()))
    inputs = hashlib.sha256("|".join(m.fingerprint for m in markers.values()).encode()).hexdigest()[:32]
    store.publish(DASHBOARD, folder, inputs, sum(n for _, n in written), markers["data_quality"].source)
    return spark.createDataFrame(written, "dataset_name string, rows bigint").crossJoin(F.broadcast(month.select(
        "reporting_month", "latest_available_month",
        F.col("has_complete_month").alias("reporting_month_is_complete"))))


__all__ = ["ALL_TABLES", "EmptyResult", "MissingPrerequisite", "Source", "base_tables_build",
           "MixedRefresh", "cohort_analysis", "customer_value_analysis", "dashboard_data", "dashboard_data_build", "full_refresh_run",
           "monthly_performance_analysis", "resumed_refresh_run", "run_steps", "single_table_refresh",
           "trailing_year_refresh"]
