"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``.sql`` file beside this module is one SELECT over named inputs: the
export tables (``export_events``, ``shard_catalog``, ``metric_catalog``) or
other files of this folder.  ``reference_sql(name)`` inlines the inputs it
needs as common table expressions, giving one statement that runs over the
three export tables alone.  The tests compare every Spark query with it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

SOURCE_TABLES = ("export_events", "shard_catalog", "metric_catalog")

# Inputs of each SQL file, other than the export tables.
SQL_INPUTS: dict[str, tuple[str, ...]] = {
    "transaction_base": (),
    "data_quality": ("transaction_base",),
    "table_basis": ("data_quality",),
    "report_basis": ("data_quality",),
    "reporting_basis": ("table_basis", "report_basis"),
    "customer_summary": ("transaction_base",),
    "overall_summary": ("customer_summary",),
    "ranked_customers": ("customer_summary", "table_basis"),
    "ntile_ranking": ("ranked_customers",),
    "top_customers": ("ranked_customers",),
    "negative_value_customers": ("customer_summary",),
    "decile_summary": ("ranked_customers",),
    "percentile_distribution": ("ranked_customers",),
    "cohort_summary": ("customer_summary",),
    "cohort_retention_curve": ("transaction_base",),
    "cohort_ltv_matrix": ("cohort_retention_curve", "table_basis"),
    "approx_customer_quantiles": ("customer_summary", "table_basis"),
    "concentration_curve": ("percentile_distribution", "report_basis"),
    "decile_series": ("decile_summary", "report_basis"),
    "cohort_series": ("cohort_summary", "report_basis"),
    "session_frame": (),
    "session_events": ("session_frame",),
    "monthly_traffic": ("session_frame",),
    "month_completeness": ("session_frame",),
    "kept_commerce": ("session_frame",),
    "monthly_commerce": ("kept_commerce",),
    "repeat_purchasers": ("kept_commerce",),
    "new_purchasers": ("kept_commerce",),
    "platform_breakdown": ("session_frame", "kept_commerce"),
    "monthly_facts": ("monthly_traffic", "monthly_commerce", "repeat_purchasers", "new_purchasers"),
    "monthly_audience_rates": ("monthly_traffic",),
    "monthly_commerce_rates": ("monthly_facts",),
    "monthly_revenue_rates": ("monthly_facts",),
    "monthly_metrics": ("monthly_facts", "monthly_audience_rates", "monthly_commerce_rates",
                        "monthly_revenue_rates"),
    "metric_long": ("monthly_metrics", "table_basis"),
    "monthly_metric_changes": ("metric_long",),
    "reporting_month": ("monthly_traffic",),
    "monthly_series": ("monthly_metrics", "report_basis"),
    "ordered_session_funnel": ("session_frame",),
    "tracking_break_alerts": ("session_frame",),
    "month_close_restatement": ("session_frame", "monthly_traffic", "monthly_commerce"),
    "linked_customer_value": ("commerce_groups",),
    "first_order_source_value": ("commerce_groups", "session_frame", "customer_summary"),
    "revenue_subtotals": ("kept_commerce",),
    "rolling_active_users": ("session_frame",),
    "curated_events_build": (),
    "inferred_sessions": ("session_frame",),
    "customer_activity_profile": ("customer_summary", "session_frame"),
    "param_lookup": (),
    "commerce_groups": (),
    "transaction_dedup": ("commerce_groups",),
    "identity_split_transactions": ("transaction_base",),
    "cross_month_duplicates": ("session_frame",),
    "refund_only_users": ("transaction_base",),
    "order_refund_ledger": ("transaction_base",),
    "repeat_order_ladder": ("transaction_base",),
    "kiosk_device_share": ("session_frame", "kept_commerce"),
    "currency_breakdown": ("transaction_base",),
    "revenue_anomalies": ("transaction_base",),
    "late_arrivals": (),
    "exact_duplicate_rows": (),
    "source_manifest": (),
    "export_day_coverage": (),
}


def sql_text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def _order(name: str, seen: list[str]) -> list[str]:
    for dep in SQL_INPUTS[name]:
        _order(dep, seen)
    if name not in seen:
        seen.append(name)
    return seen


def reference_sql(name: str) -> str:
    """One statement computing ``name`` from the export tables."""
    steps = _order(name, [])
    inputs = steps[:-1]
    body = sql_text(name)
    if not inputs:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{sql_text(dep)}\n)" for dep in inputs)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def reference_queries() -> dict[str, str]:
    """Reference SQL of every query that has a file here."""
    internal = {"table_basis", "report_basis", "ranked_customers", "session_frame",
                "kept_commerce", "monthly_facts", "commerce_groups"}
    return {name: reference_sql(name) for name in SQL_INPUTS if name not in internal}
