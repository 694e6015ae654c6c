"""Calendar comparisons and display text on hand-made monthly rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shopvalue.functions.display import format_change, format_percent_change, format_value
from shopvalue.operators.changes import METRIC_LONG_COLUMNS, monthly_metric_changes

# Made-up monthly values: (month, complete, value).
SERIES = [
    (dt.date(2023, 1, 1), True, 1_000_000.0),
    (dt.date(2023, 2, 1), True, 1_200_000.0),
    (dt.date(2023, 4, 1), True, 900.0),
    (dt.date(2023, 5, 1), True, 950.0),
    (dt.date(2023, 6, 1), True, 0.0),
    (dt.date(2023, 7, 1), True, 10.0),
    (dt.date(2023, 8, 1), True, -20.0),
    (dt.date(2023, 9, 1), True, 10.0),
    (dt.date(2024, 2, 1), True, 1_500_000.0),
    (dt.date(2024, 3, 1), False, 5.0),
]


def _long(spark):
    rows = [(m, m, m, 28, c, "local", "EUR", 21, "revenue", "net_revenue", "Net", "currency", v)
            for m, c, v in SERIES]
    return spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(METRIC_LONG_COLUMNS, [
        "date", "date", "date", "bigint", "boolean", "string", "string", "bigint", "string", "string",
        "string", "string", "double"])))


def test_month_over_month_and_year_over_year(spark):
    got = {r["month"]: r for r in monthly_metric_changes(_long(spark)).collect()}
    feb = got[dt.date(2023, 2, 1)]
    assert feb["mom_absolute_change"] == 200_000.0 and abs(feb["mom_change_pct"] - 0.2) < 1e-12
    assert got[dt.date(2023, 4, 1)]["previous_month_value"] is None  # March is missing: no fallback
    assert got[dt.date(2023, 7, 1)]["mom_absolute_change"] == 10.0
    assert got[dt.date(2023, 7, 1)]["mom_change_pct"] is None  # previous value 0
    assert got[dt.date(2023, 9, 1)]["mom_change_pct"] == 30.0 / 20.0  # divides by |previous|
    yoy = got[dt.date(2024, 2, 1)]
    assert yoy["yoy_absolute_change"] == 300_000.0 and yoy["mom_absolute_change"] is None
    assert got[dt.date(2024, 3, 1)]["mom_absolute_change"] is None  # incomplete month


def test_display_text(spark):
    df = spark.createDataFrame(
        [(1234.5, "currency"), (0.1234, "ratio"), (1234.4, "count"), (1.234, "number"), (None, "count")],
        "v double, unit string")
    got = df.select(format_value(F.col("v"), F.col("unit"), F.lit("USD")).alias("t"),
                    format_change(F.col("v"), F.col("unit"), F.lit("USD")).alias("c"),
                    format_percent_change(F.col("v")).alias("p")).collect()
    assert [r["t"] for r in got] == ["USD 1,234.50", "12.3%", "1,234", "1.23", "-"]
    assert [r["c"] for r in got] == ["USD +1,234.50", "+12.34 pp", "+1,234", "+1.23", "-"]
    assert got[1]["p"] == "+12.3%"
