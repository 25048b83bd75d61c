"""Numeric helpers that return null or a default on invalid input instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    covar_samp,
    lit,
    stddev_samp,
    try_divide,
    when,
)

DECIMAL_PATTERN = r"^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *\z"


def int_or_default(text: Column, default: int = 0) -> Column:
    """Parse a decimal string, truncating toward zero. Use `default` if invalid or outside int32."""
    value = when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return coalesce(value.try_cast("int"), lit(default))


def is_finite(value: Column) -> Column:
    """Check that a double is not null, NaN or infinite."""
    return coalesce(F.abs(value) < float("inf"), lit(False))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to a range. Unlike `least` and `greatest`, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if the denominator is 0."""
    return try_divide(numerator * 100.0, denominator)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def total(count_col: Column | str) -> Column:
    """Sum a count column, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(count_col), lit(0))


def has_variance(col: Column | str) -> Column:
    """Check whether a group's values differ. Rounding can make stddev nonzero for equal values."""
    return F.min(col) < F.max(col)


def safe_stddev(col: Column | str) -> Column:
    """Compute the sample standard deviation: null for one value, exactly 0 for constant values."""
    return stddev_samp(col) * flag(has_variance(col))


def safe_corr(col1: Column | str, col2: Column | str) -> Column:
    """Compute the Pearson correlation of two non-null columns, or null if either is constant."""
    return clamp(
        try_divide(covar_samp(col1, col2), safe_stddev(col1) * safe_stddev(col2)), -1, 1
    )
