"""Aggregate over interval-point matches without materializing the matching pairs.

A range join on a busy machine pairs every event with every concurrent task, so its output grows
quadratically with load. These operators use a sweep line instead: they sort interval endpoints and
points per group and compute running totals. The cost is independent of interval length and overlap.

Intervals use the columns start_us and end_us; points use ts_us.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    getbit,
    greatest,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from tracewright.functions.bits import WORD_BITS, highest_set_bit, bit_mask
from tracewright.functions.time import period_index
from tracewright.operators.frames import explode_records, make_struct, union_by_name
from tracewright.operators.groups import Groups
from tracewright.operators.ordered import (
    next_non_null,
    group_sum,
    with_window_columns,
    running_count,
    running_max,
    running_sum,
)
from tracewright.sources.scratch import materialize

_BITMAP_WORDS = 256


def split_by_period(intervals: DataFrame, period_us: int, period_col: str) -> DataFrame:
    """Return one row per interval and overlapping period, with the (positive) overlap duration as overlap_us."""
    start, end = col("start_us"), col("end_us")
    periods = sequence(period_index(start, period_us), period_index(end - 1, period_us))
    period_start = col(period_col) * period_us
    overlap = least(end - period_start, lit(period_us)) - greatest(
        start - period_start, lit(0)
    )
    return (
        intervals.filter(end > start)
        .withColumn(period_col, explode(periods))
        .withColumn("overlap_us", overlap)
    )


def prefilter_by_points(
    intervals: DataFrame, points: DataFrame, groups: Groups, cell_us: int
) -> DataFrame:
    """Keep the intervals that may contain a point, cheaply pruning most others before the sort.

    Each group records the cells containing its points in a fixed-size bitmap that wraps around. An interval
    is dropped only if its group has no points, or if it lies within a single cell whose bit is unset.
    The bitmaps are materialized, so Spark knows their size and, if they are small, filters before any shuffle.
    """

    def get_word_and_mask(time_col: str) -> tuple[Column, Column]:
        cell = period_index(time_col, cell_us)
        return period_index(cell, WORD_BITS) % _BITMAP_WORDS, bit_mask(cell)

    word_index, mask = get_word_and_mask("ts_us")
    bitmaps = materialize(
        groups.gather(points)
        .groupBy(*groups.keys, word_index.alias("_word"))
        .agg(bit_or(mask).alias("_bits"))
        .groupBy(*groups.keys)
        .agg(map_from_entries(collect_list(struct("_word", "_bits"))).alias("_bitmap"))
    )
    word_index, mask = get_word_and_mask("start_us")
    is_bit_set = try_element_at("_bitmap", word_index).bitwiseAND(mask) != 0
    spans_cells = period_index(col("end_us") - 1, cell_us) > period_index(
        "start_us", cell_us
    )
    return (
        groups.lookup(intervals, bitmaps)
        .filter(is_bit_set | spans_cells)
        .select(intervals.columns)
    )


def count_points_inside(
    intervals: DataFrame,
    points: DataFrame,
    groups: Groups,
    keep_empty: bool = True,
    **conditions: Column,
) -> DataFrame:
    """Add one column per named condition, counting the matching points strictly inside each interval.

    Each count is the running count just before the interval's end minus the one at its start. Intervals
    with no points, including reversed intervals, get 0, or are dropped if `keep_empty` is False.
    """
    is_point = col("ts_us").isNotNull()
    point_flags = points.select(
        *groups.keys,
        "ts_us",
        *(condition.alias(name) for name, condition in conditions.items()),
    )
    start_counts = with_window_columns(
        union_by_name(intervals, point_flags),
        groups,
        [coalesce("start_us", "ts_us"), ~is_point],
        _next_us=next_non_null("ts_us"),
        **{f"_{name}_before": running_count(col(name)) for name in conditions},
    )
    contains_point = col("_next_us") < col("end_us")
    end_counts = with_window_columns(
        start_counts if keep_empty else start_counts.filter(is_point | contains_point),
        groups,
        [coalesce("end_us", "ts_us"), is_point],
        **{name: running_count(col(name)) for name in conditions},
    )
    count_cols = (
        when(contains_point, col(name) - col(f"_{name}_before"))
        .otherwise(0)
        .alias(name)
        for name in conditions
    )
    return end_counts.filter(~is_point).select(*intervals.columns, *count_cols)


def intervals_to_deltas(
    intervals: DataFrame, keys: Sequence[str], **amounts: Column
) -> DataFrame:
    """Convert intervals to delta rows (keys, at_us, amounts): +amount at start_us and -amount at end_us.

    An interval with a null end_us produces no closing delta.
    """
    start_delta = make_struct(at_us=col("start_us"), **amounts)
    end_delta = make_struct(
        at_us=col("end_us"), **{name: -amount for name, amount in amounts.items()}
    )
    return intervals.select(*keys, explode_records(start_delta, end_delta)).filter(
        col("at_us").isNotNull()
    )


def with_presence_deltas(
    deltas: DataFrame, member_groups: Groups, count_col: str, output_col: str
) -> DataFrame:
    """Add the delta `output_col`: +1 when a member's first open interval starts, -1 when its last one ends.

    `count_col` is the delta column with an amount of 1 per interval. The running total of the new
    column is the number of distinct members with an open interval.
    """
    open_counts = with_window_columns(
        deltas, member_groups, ["at_us"], _open=running_sum(count_col)
    )
    after = col("_open")
    before = col("_open") - col(count_col)
    return open_counts.withColumn(
        output_col, (after > 0).cast("int") - (before > 0).cast("int")
    ).drop("_open")


def running_totals_at(
    points: DataFrame, deltas: DataFrame, groups: Groups, *delta_cols: str
) -> DataFrame:
    """Add each delta column's per-group running total as of each point's timestamp (inclusive)."""
    combined = union_by_name(
        points.withColumns({"at_us": col("ts_us"), "_is_point": lit(True)}),
        deltas.select(
            *groups.keys, "at_us", *delta_cols, lit(False).alias("_is_point")
        ),
    )
    totals = with_window_columns(
        combined,
        groups,
        ["at_us", "_is_point"],
        **{name: running_sum(name) for name in delta_cols},
    )
    return totals.filter("_is_point").select(*points.columns, *delta_cols)


def peaks_at(
    points: DataFrame, intervals: DataFrame, groups: Groups, *measures: str
) -> DataFrame:
    """Return, per group and distinct ts_us, each measure's maximum over the intervals strictly containing it.

    Unlike a sum, a running maximum cannot be undone when an interval ends. Each interval is therefore
    split on a grid whose cell width is the largest power of two that fits in its length. The resulting
    one to three segments each touch a cell boundary, so none expires during a running maximum towards
    that boundary. Each timestamp is probed in both directions on every grid in use. Timestamps outside
    all intervals are omitted.
    """
    first_us = col("start_us") + 1
    last_us = col("end_us") - 1
    non_empty = groups.gather(intervals).filter(col("end_us") - col("start_us") > 1)
    with_grid = non_empty.withColumn(
        "_grid", highest_set_bit(last_us - col("start_us"))
    )

    def cell_index(timestamp: Column) -> Column:
        return call_function("shiftright", timestamp, col("_grid"))

    is_forward = col("_cell") < cell_index(last_us)
    segments = with_grid.withColumn(
        "_cell", explode(sequence(cell_index(first_us), cell_index(last_us)))
    ).select(
        *groups.keys,
        "_grid",
        "_cell",
        is_forward.alias("_forward"),
        when(is_forward, first_us).otherwise(-last_us).alias("_at"),
        lit(True).alias("_held"),
        *measures,
    )

    ts = col("ts_us")
    timestamps = groups.gather(points.select(*groups.keys, "ts_us")).distinct()
    probes = (
        groups.lookup(timestamps, with_grid.select(*groups.keys, "_grid").distinct())
        .withColumn("_cell", cell_index(ts))
        .select(
            "*",
            explode_records(
                make_struct(_forward=True, _at=ts), make_struct(_forward=False, _at=-ts)
            ),
        )
    )

    cell_groups = groups.subdivided("_grid", "_cell", "_forward")
    steps = {name: running_max(name) for name in (*measures, "_held")}
    return (
        with_window_columns(
            union_by_name(probes, segments), cell_groups, ["_at", "ts_us"], **steps
        )
        .filter(ts.isNotNull() & col("_held"))
        .groupBy(*groups.keys, "ts_us")
        .agg(*(F.max(name).alias(name) for name in measures))
    )


def count_nested_intervals(
    outer: DataFrame, inner: DataFrame, groups: Groups, output_col: str
) -> DataFrame:
    """Add to each distinct outer row the number of inner intervals that lie strictly within it.

    A group's inner intervals are ranked by descending start time, so those starting after an outer
    interval form a prefix of length k. As in a Fenwick tree, the bits of k split that prefix into a
    few aligned blocks. Within each block, a running count by end time gives how many also end before
    the outer interval. The work per row is logarithmic in the group's number of inner intervals.
    """
    is_inner = col("_outer").isNull()
    combined = union_by_name(
        outer.select(
            *groups.keys, "start_us", "end_us", struct(*outer.columns).alias("_outer")
        ),
        inner.select(*groups.keys, "start_us", "end_us"),
    )
    ranked = with_window_columns(
        combined,
        groups,
        [-col("start_us"), is_inner],
        _rank=running_count(is_inner),
        _size=group_sum(is_inner.cast("long")),
    ).withColumn("_rank", col("_rank") - is_inner.cast("long"))

    # An outer row queries one block per set bit of its rank; that block's inner rows have the bit unset.
    all_bits = sequence(lit(0), highest_set_bit("_size"))
    block_bits = F.filter(all_bits, lambda bit: (getbit("_rank", bit) == 0) == is_inner)
    exploded = ranked.withColumn("_digit", explode_outer(block_bits)).filter(
        ~is_inner | col("_digit").isNotNull()
    )
    block = call_function("shiftright", col("_rank"), col("_digit") + 1)
    block_counts = with_window_columns(
        exploded.select(
            *groups.keys, "_digit", block.alias("_block"), "end_us", "_outer"
        ),
        groups.subdivided("_digit", "_block"),
        ["end_us", is_inner],
        _nested=running_count(is_inner),
    )
    totals = (
        block_counts.filter(~is_inner)
        .groupBy(*groups.keys, "_outer")
        .agg(F.sum("_nested").alias(output_col))
    )
    return totals.select("_outer.*", output_col)
