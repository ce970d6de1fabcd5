"""Numeric checks. NaN needs explicit handling: Spark orders it above every number and ``isNull`` misses it."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from prevalens.functions.columns import ColumnOrName, to_column

# Absolute tolerance for floating-point error when comparing a value to a computed bound or bin edge.
TOLERANCE = 1e-9


def is_missing(value: ColumnOrName) -> Column:
    """Check whether the value is null or NaN. The result is never null."""
    value = to_column(value)
    return value.isNull() | F.isnan(value)


def is_finite(value: ColumnOrName) -> Column:
    """Check whether the value is neither NaN nor infinite."""
    return F.abs(to_column(value)) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = to_column(value)
    return F.when(is_finite(value), value)


def nan_to_null(value: ColumnOrName) -> Column:
    return F.nanvl(to_column(value), F.lit(None))


def is_within(value: ColumnOrName, low: Column | float, high: Column | float) -> Column:
    """Check ``low <= value <= high``, allowing for rounding error in computed bounds."""
    return to_column(value).between(low - TOLERANCE, high + TOLERANCE)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
