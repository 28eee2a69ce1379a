"""Clean and resample the usage log into a regular five-minute time series per task and machine."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    isnotnull,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from tracewright.operators.groups import groups_of
from tracewright.operators.intervals import split_by_period
from tracewright.operators.ordered import preceding_max, with_window_columns
from tracewright.session import run_concurrently
from tracewright.sources.tables import Table
from tracewright.trace import SLOT_US, TASK_KEY_COLUMNS

_SERIES_KEYS = (*TASK_KEY_COLUMNS, "machine_id")
_METRIC_COLUMNS = {"cpu": "mean_cpu", "mem": "assigned_mem"}


def store_usage_series(
    task_usage: DataFrame, output_dir: str, max_gap_slots: int = 2
) -> DataFrame:
    """Write the result of `build_usage_series` to `output_dir/series` and return the stored table.

    Rows with `end_us <= start_us` are written to `output_dir/quarantine`. A rerun overwrites both outputs.
    """
    spark = task_usage.sparkSession
    series = Table(spark, f"{output_dir}/series")
    quarantine = Table(spark, f"{output_dir}/quarantine")
    write_quarantine = partial(
        quarantine.replace, task_usage.filter(col("end_us") <= col("start_us"))
    )
    run_concurrently(
        spark,
        [
            partial(series.replace, build_usage_series(task_usage, max_gap_slots)),
            write_quarantine,
        ],
    )
    return series.read()


def build_usage_series(task_usage: DataFrame, max_gap_slots: int = 2) -> DataFrame:
    """Compute the covered time and overlap-weighted mean CPU and memory per task, machine and slot.

    Duplicate measurement windows are merged, keeping the maximum of each metric. Gaps of up to
    `max_gap_slots` are filled by linear interpolation and have a `covered_us` of 0.
    """
    slot, step = col("slot"), col("step")
    # Window partitions are bounded: after aggregation, a series has at most one row per trace slot.
    next_row = lead(struct(slot, *_METRIC_COLUMNS)).over(
        Window.partitionBy(*_SERIES_KEYS).orderBy(slot)
    )
    slots_to_next = col("next.slot") - slot
    n_fill_slots = when(
        slots_to_next - 1 <= max_gap_slots, slots_to_next - 1
    ).otherwise(0)

    def interpolate(name: str) -> Column:
        interpolated = (
            col(name) + (col("next")[name] - col(name)) * step / slots_to_next
        )
        return when(step == 0, col(name)).otherwise(interpolated).alias(name)

    covered_us = when(step == 0, col("covered_us")).otherwise(0).alias("covered_us")
    return (
        _aggregate_usage_by_slot(task_usage)
        .withColumn("next", next_row)
        .withColumn("step", explode(sequence(lit(0), n_fill_slots)))
        .select(
            *_SERIES_KEYS,
            (slot + step).alias("slot"),
            covered_us,
            *map(interpolate, _METRIC_COLUMNS),
        )
    )


def _aggregate_usage_by_slot(task_usage: DataFrame) -> DataFrame:
    groups = groups_of(task_usage, *_SERIES_KEYS)
    valid_df = groups.gather(task_usage.filter(col("end_us") > col("start_us")))
    windows = valid_df.groupBy(*_SERIES_KEYS, "start_us", "end_us")
    windows = windows.agg(
        *(F.max(source).alias(name) for name, source in _METRIC_COLUMNS.items())
    )
    windows = with_window_columns(
        windows,
        groups,
        ["start_us", "end_us"],
        covered_until_us=preceding_max("end_us"),
    )

    # To avoid double counting, a window only adds coverage past the latest end of the preceding windows.
    overlap = col("overlap_us")
    overlap_start = greatest("start_us", col("slot") * SLOT_US)
    newly_covered = greatest(
        overlap - greatest(col("covered_until_us") - overlap_start, lit(0)), lit(0)
    )
    weights = {name: when(isnotnull(name), overlap) for name in _METRIC_COLUMNS}
    means = (
        (F.sum(weight * col(name)) / F.sum(weight)).alias(name)
        for name, weight in weights.items()
    )
    segments = split_by_period(windows, SLOT_US, "slot")
    return segments.groupBy(*_SERIES_KEYS, "slot").agg(
        F.sum(newly_covered).alias("covered_us"), *means
    )
