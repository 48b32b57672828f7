"""Numeric expressions for missing values, rounding and ratios."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, try_divide, when


def null_if_not_finite(col_name: str) -> Column:
    """Replace NaN and infinities with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(col_name) < math.inf, col(col_name))


def clip_negative(value: Column) -> Column:
    """Clip negative values to zero. Unlike `greatest`, this preserves nulls."""
    return when(value <= 0, 0.0).otherwise(value)


def round_hundredths(value: Column) -> Column:
    """Round the floating-point value to two decimals using half-to-even, matching NumPy."""
    return rint(value * 100) / 100


def rounded_mean(col_name: str) -> Column:
    """Aggregate an integer column to its mean, rounded half away from zero to two decimals.

    Decimal division avoids the floating-point error that would round a mean such as 1.005 down.
    """
    total = F.sum(col_name).cast("decimal(19,0)")
    count = F.count(col_name).cast("decimal(19,0)")
    return F.round(try_divide(total, count), 2).cast("double")


def percent_change(value: Column, base: Column) -> Column:
    """Return the percentage change from `base` to `value`, or null if `base` is zero."""
    return 100 * (try_divide(value, base) - 1)
