"""Observed customer value and e-commerce performance tables on Spark.

The package turns a nested web-analytics event export into deduplicated
purchase/refund rows, data-quality coverage, per-customer value, value
deciles and a concentration curve, first-purchase cohorts, monthly traffic
and commerce KPIs, and month-over-month / year-over-year changes between
complete calendar months.  Every operator maps DataFrames to DataFrames with
Spark's built-in expressions, so Catalyst plans and distributes the work.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
