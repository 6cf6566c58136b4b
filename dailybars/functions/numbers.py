"""Numeric column expressions for price calculations."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_pop, rint, stddev_pop, try_divide, when


def is_finite(value: Column) -> Column:
    """Check that a double is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percent change from ``previous``, or null if ``previous`` is null or zero."""
    return try_divide(current - previous, previous) * 100


def round_cents(value: Column) -> Column:
    """Scale by 100, round half to even and scale back, all in double precision.

    This matches numpy and pandas. Spark's ``round`` and ``bround`` use the decimal
    representation instead and differ by one cent for values such as 0.575.
    """
    return rint(value * 100) / 100


def clip(value: Column, limit: float) -> Column:
    """Clip the value to ``[-limit, limit]``, preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def has_variation(value: Column | str) -> Column:
    """Aggregate: check that values are not all equal. Rounding makes a variance test unreliable."""
    return F.min(value) != F.max(value)


def pearson(left: str, right: str) -> Column:
    """Aggregate: return the Pearson correlation, or null where ``corr`` would divide by zero."""
    stddev_product = stddev_pop(left) * stddev_pop(right)
    return when(
        has_variation(left) & has_variation(right),
        try_divide(covar_pop(left, right), stddev_product),
    )
