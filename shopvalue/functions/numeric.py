"""Ratios that give NULL instead of failing on a zero or NULL divisor."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as double; NULL when the divisor is 0 or NULL."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double"), den.cast("double"))


def zero_if_missing(x: Column) -> Column:
    """NULL and NaN read as 0.0."""
    x = x.cast("double")
    return F.coalesce(F.nanvl(x, F.lit(0.0)), F.lit(0.0))


def is_missing(x: Column) -> Column:
    """True for NULL and NaN."""
    return x.isNull() | F.isnan(x.cast("double"))
