"""Display text for report cards, as column expressions.

Units: ``count`` is rounded to an integer with comma thousands ("1,234"),
``currency`` is the label, a space and the amount with two decimals
("USD 1,234.50"), ``ratio`` is a percentage with one decimal ("12.3%"), and
``number`` has comma thousands and two decimals.  Changes are signed; a
ratio change is shown in percentage points.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopvalue.functions.numeric import is_missing

MISSING = "-"


def format_value(value: Column, unit: Column, currency: Column) -> Column:
    """Display text of a value by its unit; NULL or NaN gives '-'."""
    v = value.cast("double")
    text = (F.when(unit == "count", F.format_number(F.round(v, 0), 0))
             .when(unit == "currency", F.concat(currency, F.lit(" "), F.format_number(v, 2)))
             .when(unit == "ratio", F.concat(F.format_number(v * 100, 1), F.lit("%")))
             .otherwise(F.format_number(v, 2)))
    return F.when(is_missing(v), F.lit(MISSING)).otherwise(text)


def format_change(change: Column, unit: Column, currency: Column) -> Column:
    """Signed absolute change; ratios in percentage points."""
    v = change.cast("double")
    text = (F.when(unit == "count", F.format_string("%+,.0f", v))
             .when(unit == "currency", F.concat(currency, F.lit(" "), F.format_string("%+,.2f", v)))
             .when(unit == "ratio", F.format_string("%+,.2f pp", v * 100))
             .otherwise(F.format_string("%+,.2f", v)))
    return F.when(is_missing(v), F.lit(MISSING)).otherwise(text)


def format_percent_change(change: Column) -> Column:
    """Signed relative change as a percentage with one decimal."""
    v = change.cast("double")
    return F.when(is_missing(v), F.lit(MISSING)).otherwise(F.format_string("%+,.1f%%", v * 100))
