"""Order-independent aggregates that support partial aggregation before a shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, coalesce, col, lit, struct, when


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing an existing Column through."""
    return col(value) if isinstance(value, str) else value


def min_if(value: Column | str, condition: Column) -> Column:
    """Return the minimum over rows matching the condition."""
    return F.min(when(condition, as_column(value)))


def max_if(value: Column | str, condition: Column) -> Column:
    """Return the maximum over rows matching the condition."""
    return F.max(when(condition, as_column(value)))


def sum_if(value: Column | str, condition: Column) -> Column:
    """Return the sum over rows matching the condition, or 0 if there are no non-null values."""
    return coalesce(F.sum(when(condition, as_column(value))), lit(0))


def earliest_value(column: str, time_column: str = "ts_us") -> Column:
    """Return the earliest non-null value, breaking timestamp ties by the smallest value."""
    return min_if(struct(time_column, column), col(column).isNotNull())[column]


def latest_reading(value: Column | str, time_column: str = "ts_us") -> Column:
    """Return the latest non-null value as an (age, value) struct, breaking timestamp ties by the smallest value.

    Newer readings sort first, so readings from multiple groups or deliveries can be merged with `min`.
    """
    value = as_column(value)
    return min_if(
        struct(bitwise_not(time_column).alias("age"), value.alias("value")),
        value.isNotNull(),
    )


def latest_value(value: Column | str, time_column: str = "ts_us") -> Column:
    """Return the latest non-null value, breaking timestamp ties by the smallest value."""
    return latest_reading(value, time_column)["value"]
