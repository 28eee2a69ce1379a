"""Helpers for combining and reshaping DataFrames."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct, try_divide

from tracewright.sources.scratch import checkpoint


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def make_struct(**fields: Column | str | int | float | bool | None) -> Column:
    """Build a struct from columns and literals. Strings are treated as literals, not column names."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def explode_records(*records: Column) -> Column:
    """Return a generator expression that explodes each input row into one row per record."""
    return inline(array(*records))


def with_shares(df: DataFrame, **shares: str) -> DataFrame:
    """Add a fraction-of-total column for each `output_name=source_column` pair; null if the total is 0.

    The input is checkpointed and read twice, since a global window would move all rows to a single partition.
    """
    checkpointed_df = checkpoint(df)
    totals = checkpointed_df.agg(
        make_struct(**{name: F.sum(column) for name, column in shares.items()})
    ).scalar()
    return checkpointed_df.withColumns(
        {name: try_divide(column, totals[name]) for name, column in shares.items()}
    )
