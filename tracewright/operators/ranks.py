"""Exact percentiles and ranks per group.

Rows are counted per distinct value and the counts are accumulated in value order. Unlike Spark's
exact `percentile`, this never holds an entire group in memory.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from tracewright.functions.aggregates import min_if
from tracewright.operators.groups import Groups
from tracewright.operators.ordered import group_sum, with_window_columns, running_sum


def cumulative_distribution(df: DataFrame, groups: Groups, value_col: str) -> DataFrame:
    """Return one row per group and `value`, with the counts n, n_up_to (cumulative, inclusive) and n_total.

    Nulls are not counted but still get a row, so all-null groups are preserved. Group the result by
    its keys and aggregate with `percentile` or `median`, or select `average_rank`.
    """
    counts = df.groupBy(*groups.keys, col(value_col).alias("value")).agg(
        count(value_col).alias("n")
    )
    return with_window_columns(
        counts, groups, ["value"], n_up_to=running_sum("n"), n_total=group_sum("n")
    )


def reaches_percentile(percent: float) -> Column:
    """Check whether at least `percent`% of the group is at or below a cumulative distribution row's value."""
    if not 0 <= percent <= 100:
        raise ValueError(f"a percentage must lie between 0 and 100, not {percent}")
    quantile = Fraction(percent).limit_denominator(10_000) / 100
    return col("n_up_to") * quantile.denominator >= col("n_total") * quantile.numerator


def percentile(percent: float) -> Column:
    """Aggregate a cumulative distribution to the smallest value with at least `percent`% at or below it."""
    return min_if("value", reaches_percentile(percent))


def median() -> Column:
    """Aggregate a cumulative distribution to its middle value, or the mean of the middle two."""
    upper_median = min_if("value", 2 * col("n_up_to") > col("n_total"))
    return percentile(50) / 2 + upper_median / 2


def average_rank() -> Column:
    """Return each value's 1-based rank in a cumulative distribution, averaged over ties."""
    return col("n_up_to") - (col("n") - 1) / 2
