"""Aggregations that reduce data to small tables for use with any plotting tool."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    concat_ws,
    count_if,
    explode,
    floor,
    inline,
    least,
    lit,
    md5,
    sequence,
    try_divide,
    when,
)

from tracewright.functions.statistics import TOLERANCE
from tracewright.operators.frames import explode_records, make_struct, union_by_name

# Chart name -> (x column, y column).
ColumnPairs = Mapping[str, tuple[str, str]]


def histogram(df: DataFrame, column: str, edges: Sequence[float]) -> DataFrame:
    """Return (bin, lo, hi, n, total) for every bin defined by `edges`, including empty bins.

    Bins cover lo <= value < hi, and the last bin also includes its upper edge. Values are compared
    directly with the edges, since dividing by the bin width can put a boundary value in the previous
    bin. `total` includes out-of-range values.
    """
    bin_bounds = list(pairwise(float(edge) for edge in edges))
    if not bin_bounds or any(lo >= hi for lo, hi in bin_bounds):
        raise ValueError("a histogram needs at least two edges, in rising order")
    value = col(column)
    bin_structs = [
        make_struct(
            bin=i,
            lo=lo,
            hi=hi,
            n=count_if(
                (value >= lo) & (value <= hi if hi == edges[-1] else value < hi)
            ),
        )
        for i, (lo, hi) in enumerate(bin_bounds)
    ]
    return df.agg(
        array(*bin_structs).alias("bars"), F.count(value).alias("total")
    ).select(inline("bars"), "total")


def density_histogram(
    df: DataFrame, columns: Sequence[str], bins: int = 100
) -> DataFrame:
    """Return (measure, bin, lo, hi, n, density) for equal-width bins spanning each column's range.

    Each measure's density integrates to 1. A constant column gets a range of width 1 around its
    value, and an all-null column produces no rows.
    """
    if bins < 1:
        raise ValueError("a histogram needs at least one bin")
    values = df.select(
        explode_records(
            *(
                make_struct(measure=name, value=col(name).cast("double"))
                for name in columns
            )
        )
    ).dropna()
    margin = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges = values.groupBy("measure").agg(
        (F.min("value") - margin).alias("low"),
        (F.max("value") + margin).alias("high"),
        F.count("*").alias("total"),
    )

    low = col("low")
    span = col("high") - col("low")
    bin_index = least(
        floor(try_divide((col("value") - low) * bins, span)), lit(bins - 1)
    )
    # Safe to broadcast: there is one range per column, regardless of input size.
    binned_df = values.join(broadcast(ranges), "measure").withColumn(
        "bin", bin_index.cast("int")
    )
    all_bins = ranges.withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
    counts = (
        union_by_name(binned_df, all_bins)
        .groupBy(*ranges.columns, "bin")
        .agg(F.count("value").alias("n"))
    )
    return counts.select(
        "measure",
        "bin",
        (low + col("bin") * span / bins).alias("lo"),
        (low + (col("bin") + 1) * span / bins).alias("hi"),
        "n",
        try_divide("n", col("total") * (span / bins)).alias("density"),
    )


def mean_by(
    df: DataFrame, x_col: str, y_cols: Sequence[str], count: str = "n"
) -> DataFrame:
    """Return line chart data: the mean of each of `y_cols` and the row count, grouped and sorted by `x_col`."""
    return (
        df.groupBy(x_col)
        .agg(*(avg(y).alias(y) for y in y_cols), F.count("*").alias(count))
        .orderBy(x_col)
    )


def pair_points(
    df: DataFrame, pairs: ColumnPairs, keys: Sequence[str] = ()
) -> DataFrame:
    """Explode each row into one (keys, pair, x, y) point per column pair."""
    points = (
        make_struct(pair=name, x=col(x), y=col(y)) for name, (x, y) in pairs.items()
    )
    return df.select(*keys, explode_records(*points))


def scatter_points(
    df: DataFrame, keys: Sequence[str], pairs: ColumnPairs, max_points: int = 1000
) -> DataFrame:
    """Return scatter plot data: `pair_points` for the rows whose colon-joined keys have the smallest MD5 hashes.

    The sample is deterministic and uniform over the keys.
    """
    digest = md5(concat_ws(":", *keys))
    return pair_points(
        df.withColumn("_digest", digest).orderBy("_digest").limit(max_points),
        pairs,
        keys,
    )


def heatmap(df: DataFrame, pairs: ColumnPairs, cells_per_unit: int = 100) -> DataFrame:
    """Return (pair, x_cell, y_cell, n, share) for each non-empty grid cell, ignoring points with a missing coordinate."""
    cell_index = {
        axis: floor(cells_per_unit * col(axis) + TOLERANCE).alias(f"{axis}_cell")
        for axis in "xy"
    }
    counts = (
        pair_points(df, pairs)
        .dropna()
        .groupBy("pair", cell_index["x"], cell_index["y"])
        .agg(F.count("*").alias("n"))
    )
    pair_totals = counts.groupBy("pair").agg(F.sum("n").alias("total"))
    share = (col("n") / col("total")).alias("share")
    return counts.join(broadcast(pair_totals), "pair").select(*counts.columns, share)
