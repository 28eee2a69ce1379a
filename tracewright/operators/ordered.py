"""Skew-aware window functions that never process a hot group in a single task.

    with_window_columns(events, machines, ["ts_us"], down_us=previous_non_null("ts_us"), n=running_count())

Non-skewed groups use a regular window. A hot group is materialized and range-partitioned by its
sort order into slices of roughly equal size. The window runs within each slice, and one summary
row per slice carries over the other slices' contribution. The result does not depend on the
slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tracewright.functions.aggregates import as_column
from tracewright.operators.frames import union_by_name
from tracewright.operators.groups import (
    SLICES_PER_PARTITION,
    Groups,
    min_hot_rows,
    hot_group_partition_count,
)
from tracewright.sources.scratch import checkpoint, materialize

_SAMPLED_ROWS_PER_SLICE = 64

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

_WindowFunction = Callable[[str, WindowSpec], Column]


@dataclass(frozen=True)
class WindowStep:
    """A window function decomposed so that it can be computed per slice.

    `within` runs over the rows of a slice and `across` over the `summary` of each slice of the
    group. `merge` combines the two results for each row.
    """

    value: Column
    within: _WindowFunction
    summary: Callable[[str], Column]
    across: _WindowFunction
    merge: Callable[[Column, Column], Column] = coalesce


def previous_non_null(value: Column | str) -> WindowStep:
    """Return the last non-null value before the current row."""
    return WindowStep(
        as_column(value),
        _over_frame(_last_ignore_nulls, _PRECEDING_FRAME),
        _last_in_slice,
        _over_frame(_last_ignore_nulls, _PRECEDING_FRAME),
    )


def forward_fill(value: Column | str) -> WindowStep:
    """Return the last non-null value at or before the current row."""
    return WindowStep(
        as_column(value),
        _over_frame(_last_ignore_nulls, _CUMULATIVE_FRAME),
        _last_in_slice,
        _over_frame(_last_ignore_nulls, _PRECEDING_FRAME),
    )


def next_non_null(value: Column | str) -> WindowStep:
    """Return the first non-null value after the current row."""
    return WindowStep(
        as_column(value), _lead_ignore_nulls, _first_in_slice, _lead_ignore_nulls
    )


def running_sum(value: Column | str) -> WindowStep:
    """Return the sum up to and including the current row, treating nulls as 0."""
    amount = coalesce(value, lit(0))
    return WindowStep(
        amount,
        _over_frame(F.sum, _CUMULATIVE_FRAME),
        F.sum,
        _over_frame(F.sum, _PRECEDING_FRAME),
        _add_slice_offset,
    )


def running_count(condition: Column | bool = True) -> WindowStep:
    """Count the rows that match the condition, up to and including the current row."""
    return running_sum(lit(condition).cast("long"))


def running_max(value: Column | str) -> WindowStep:
    """Return the maximum up to and including the current row."""
    return WindowStep(
        as_column(value),
        _over_frame(F.max, _CUMULATIVE_FRAME),
        F.max,
        _over_frame(F.max, _PRECEDING_FRAME),
        greatest,
    )


def preceding_max(value: Column | str) -> WindowStep:
    """Return the maximum over all preceding rows."""
    return WindowStep(
        as_column(value),
        _over_frame(F.max, _PRECEDING_FRAME),
        F.max,
        _over_frame(F.max, _PRECEDING_FRAME),
        greatest,
    )


def group_sum(value: Column | str) -> WindowStep:
    """Return the sum over the row's entire group."""
    unbounded_sum = _over_frame(F.sum, _UNBOUNDED_FRAME)
    return WindowStep(
        as_column(value),
        unbounded_sum,
        F.sum,
        unbounded_sum,
        lambda within, across: coalesce(across, within),
    )


def with_window_columns(
    rows: DataFrame, groups: Groups, order: Sequence[Column | str], **steps: WindowStep
) -> DataFrame:
    """Add or replace one column per step, computed over a window partitioned by the group keys.

    Rows are sorted by `order`, ascending with nulls first; the order of ties is nondeterministic.
    """
    output_cols = list(dict.fromkeys([*rows.columns, *steps]))
    window = Window.partitionBy(*groups.keys).orderBy(*order)
    window_exprs = {
        name: step.within(f"_in_{name}", window) for name, step in steps.items()
    }
    if not groups.skewed:
        return _with_inputs(rows, steps).withColumns(window_exprs).select(output_cols)
    return union_by_name(
        _with_inputs(rows.filter(~groups.is_hot()), steps)
        .withColumns(window_exprs)
        .select(output_cols),
        _apply_sliced_windows(
            rows.filter(groups.is_hot()), groups.keys, order, steps
        ).select(output_cols),
    )


def _with_inputs(rows: DataFrame, steps: dict[str, WindowStep]) -> DataFrame:
    return rows.withColumns({f"_in_{name}": step.value for name, step in steps.items()})


def _apply_sliced_windows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    steps: dict[str, WindowStep],
) -> DataFrame:
    # Break ties by file position, which is stable across reads, so a slice boundary can fall between equal rows.
    tiebreaker = shiftright(xxhash64("_metadata.file_name"), 1) + col(
        "_metadata.row_index"
    )
    order = [*order, "_place"]
    sliced = _with_inputs(
        _assign_slices(materialize(rows).withColumn("_place", tiebreaker), keys, order),
        steps,
    )

    summaries = (
        sliced.filter(col("_cuts").isNotNull())
        .groupBy("_slice", *keys)
        .agg(
            *(
                step.summary(f"_in_{name}").alias(f"_in_{name}")
                for name, step in steps.items()
            )
        )
    )
    summary_window = Window.partitionBy(*keys).orderBy("_slice")
    carryover = checkpoint(
        summaries.select(
            *(col(key).alias(f"_to_{key}") for key in ("_slice", *keys)),
            *(
                step.across(f"_in_{name}", summary_window).alias(f"_across_{name}")
                for name, step in steps.items()
            ),
        )
    )
    join_condition = [
        col("_slice") == col("_to__slice"),
        *(col(key).eqNullSafe(col(f"_to_{key}")) for key in keys),
    ]

    # Assign slices to partitions round-robin. With so few slices, hashing would double the load on some partitions.
    n_partitions = hot_group_partition_count(rows.sparkSession)
    partition_id = pmod(
        shiftright("_hash", 1) + zeroifnull("_slice"), lit(n_partitions)
    ).cast("int")
    # Only the first sort key is cheap to compare, so lead with a hash that distinguishes slices.
    slice_window = Window.partitionBy(
        xxhash64(*keys, "_slice"), *keys, "_slice", "_turn"
    ).orderBy(*order)
    return (
        sliced.withColumn("_turn", partition_id)
        .repartitionById(n_partitions, "_turn")
        .withColumns(
            {
                f"_within_{name}": step.within(f"_in_{name}", slice_window)
                for name, step in steps.items()
            }
        )
        .join(broadcast(carryover), join_condition, "left")
        .withColumns(
            {
                name: step.merge(col(f"_within_{name}"), col(f"_across_{name}"))
                for name, step in steps.items()
            }
        )
    )


def _assign_slices(
    materialized: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add _position and _slice, the number of slice boundaries at or before the row (null in an unsplit group).

    There are about SLICES_PER_PARTITION * `hot_group_partition_count` boundaries regardless of input
    size. This limits the size of the boundaries and slice summaries, both of which are broadcast.
    """
    spark = materialized.sparkSession
    n_partitions = hot_group_partition_count(spark)
    rows_per_slice = (
        max(min_hot_rows(spark), materialized.count() // n_partitions)
        // SLICES_PER_PARTITION
        + 1
    )
    samples_per_slice = min(_SAMPLED_ROWS_PER_SLICE, rows_per_slice)

    group_hash = xxhash64(*keys).alias("_hash")
    sort_cols = (as_column(column).alias(f"part_{i}") for i, column in enumerate(order))
    sort_key = struct(*sort_cols).alias("_position")
    boundaries = checkpoint(
        materialized.sample(samples_per_slice / rows_per_slice, seed=0)
        .select(group_hash, sort_key)
        .withColumn(
            "_rank", row_number().over(Window.partitionBy("_hash").orderBy("_position"))
        )
        .filter(col("_rank") % samples_per_slice == 0)
        .groupBy("_hash")
        .agg(
            sort_array(collect_list("_position")).alias("_cuts"), lit(0).alias("_slice")
        )
    )

    sliced = (
        materialized.select("*", group_hash)
        .join(broadcast(boundaries), "_hash", "left")
        .select("*", sort_key)
    )
    for bit in reversed(range((n_partitions * SLICES_PER_PARTITION).bit_length())):
        candidate_slice = col("_slice") + (1 << bit)
        reaches_boundary = get("_cuts", candidate_slice - 1) <= col("_position")
        sliced = sliced.withColumn(
            "_slice", when(reaches_boundary, candidate_slice).otherwise(col("_slice"))
        )
    return sliced


def _over_frame(
    agg_func: Callable[[str], Column], frame: tuple[int, int]
) -> _WindowFunction:
    return lambda name, window: agg_func(name).over(window.rowsBetween(*frame))


def _last_ignore_nulls(name: str) -> Column:
    return last(name, ignorenulls=True)


def _lead_ignore_nulls(name: str, window: WindowSpec) -> Column:
    # `first` over the following rows would rescan them for every row; `lead` takes one pass.
    return expr(f"lead(`{name}`) IGNORE NULLS").over(window)


def _last_in_slice(name: str) -> Column:
    return max_by(name, when(col(name).isNotNull(), col("_position")))


def _first_in_slice(name: str) -> Column:
    return min_by(name, when(col(name).isNotNull(), col("_position")))


def _add_slice_offset(within: Column, across: Column) -> Column:
    return coalesce(within + across, within)
