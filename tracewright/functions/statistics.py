"""Ratios and coefficients that return null instead of raising an error when undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_pop, stddev_pop, try_divide, when

from tracewright.functions.aggregates import as_column

# Floating-point sums vary slightly with summation order. Threshold comparisons use this
# tolerance so that a value exactly on the threshold is classified the same way in every run.
TOLERANCE = 1e-9


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded percentage, or null if the denominator is 0 or null."""
    return try_divide(100.0 * as_column(numerator), denominator)


def varies(value: Column | str) -> Column:
    """Return whether a group has at least two distinct values. Exact, unlike a variance check."""
    return F.min(value) < F.max(value)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation over rows with both values non-null, or null if either column is constant.

    Spark's built-in `corr` raises a divide-by-zero error on a constant column in ANSI mode.
    """
    x, y = as_column(x), as_column(y)
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    coefficient = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(varies(x) & varies(y), coefficient)
