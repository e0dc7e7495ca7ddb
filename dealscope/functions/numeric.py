"""Numeric helpers: banker's rounding, safe ratios and month buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_even(col: Column | str, places: int = 0) -> Column:
    """Round half to even (2.5 -> 2, 3.5 -> 4, 0.25 -> 0.2 at one place)."""
    return F.bround(col, places)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double, null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"),
                        F.when(denominator != 0, denominator.cast("double")))


def guarded_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double, 0 unless the denominator is positive."""
    return F.when(denominator > 0, numerator.cast("double") / denominator.cast("double")).otherwise(F.lit(0.0))


def month_start(col: Column | str) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "month")


def as_double_or_nan_null(col: Column | str) -> Column:
    """A double with NaN treated as missing."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def exact_mean(col: Column | str, scale: int = 10) -> Column:
    """Mean of non-null values, independent of summation order.

    Values are summed exactly as decimals, and the exact sum is divided as a
    double by the count, so the result does not depend on partitioning.
    Null when there are no values.
    """
    c = F.col(col) if isinstance(col, str) else col
    total = F.sum(c.cast(f"decimal(38,{scale})")).cast("double")
    count = F.count(c)
    return F.when(count > 0, total / count.cast("double"))
