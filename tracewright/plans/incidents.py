"""Task interruptions by machine: bursts, load at eviction time and excess failures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    when,
)

from tracewright.functions.events import is_event
from tracewright.functions.time import before_trace_end
from tracewright.operators.groups import groups_of
from tracewright.operators.intervals import (
    intervals_to_deltas,
    running_totals_at,
    prefilter_by_points,
    peaks_at,
    with_presence_deltas,
)
from tracewright.operators.ordered import (
    forward_fill,
    group_sum,
    with_window_columns,
    previous_non_null,
)
from tracewright.plans.lifecycle import build_runs
from tracewright.sources.scratch import materialize
from tracewright.trace import (
    EVICT,
    FAIL,
    FINISH,
    INTERRUPTION_EVENTS,
    SLOT_US,
    TASK_KEY_COLUMNS,
)


def machine_interruptions(task_events: DataFrame) -> DataFrame:
    """Return evict, fail, kill and lost events with a non-null machine_id. Supports streaming DataFrames."""
    is_machine_interruption = (
        is_event(*INTERRUPTION_EVENTS) & col("machine_id").isNotNull()
    )
    return task_events.filter(is_machine_interruption).select(
        *TASK_KEY_COLUMNS, "machine_id", "ts_us", "event_type"
    )


def interruption_bursts(
    task_events: DataFrame, gap_us: int = SLOT_US, min_interruptions: int = 3
) -> DataFrame:
    """Sessionize each machine's interruptions into bursts of at least `min_interruptions`, with gaps up to `gap_us`."""
    events = machine_interruptions(task_events).filter(before_trace_end())
    machine_groups = groups_of(events, "machine_id")
    with_previous_ts = with_window_columns(
        machine_groups.gather(events).distinct(),
        machine_groups,
        ["ts_us"],
        before_us=previous_non_null("ts_us"),
    )
    is_same_burst = coalesce(col("ts_us") - col("before_us") <= gap_us, lit(False))
    return (
        with_window_columns(
            with_previous_ts,
            machine_groups,
            ["ts_us", is_same_burst],
            first_us=forward_fill(when(~is_same_burst, col("ts_us"))),
        )
        .groupBy("machine_id", "first_us")
        .agg(
            F.max("ts_us").alias("last_us"),
            count("*").alias("n_interruptions"),
            count_if(is_event(EVICT)).alias("n_evictions"),
            count_distinct("job_id").alias("n_jobs"),
        )
        .filter(col("n_interruptions") >= min_interruptions)
    )


def eviction_context(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Enrich each eviction with the task count and peak CPU and memory of the matching usage rows.

    A usage row matches if it is on the same machine and the eviction falls strictly inside its window.
    Unmatched evictions are dropped.
    """
    events = (
        machine_interruptions(task_events).filter(is_event(EVICT)).drop("event_type")
    )
    usage_windows = (
        task_usage.filter(col("end_us") - col("start_us") > 1)
        .withColumnsRenamed({"max_cpu": "peak_cpu", "max_mem": "peak_mem"})
        .select(
            *TASK_KEY_COLUMNS,
            "machine_id",
            "start_us",
            "end_us",
            "peak_cpu",
            "peak_mem"
        )
    )
    machine_groups = groups_of([events, usage_windows], "machine_id")
    evictions = machine_groups.gather(events).distinct()
    candidate_windows = materialize(
        prefilter_by_points(usage_windows, events, machine_groups, SLOT_US)
    )

    trimmed_windows = machine_groups.gather(candidate_windows).withColumn(
        "start_us", col("start_us") + 1
    )
    deltas = intervals_to_deltas(
        trimmed_windows, ["machine_id", *TASK_KEY_COLUMNS], n_windows=lit(1)
    )
    deltas = with_presence_deltas(
        deltas, machine_groups.subdivided(*TASK_KEY_COLUMNS), "n_windows", "n_tasks"
    )
    task_counts = running_totals_at(evictions, deltas, machine_groups, "n_tasks")
    peaks = peaks_at(events, candidate_windows, machine_groups, "peak_cpu", "peak_mem")
    return (
        machine_groups.subdivided("ts_us")
        .lookup(task_counts, peaks)
        .select(*task_counts.columns, "peak_cpu", "peak_mem")
    )


def machine_excess_failures(task_events: DataFrame) -> DataFrame:
    """Compare each machine's failed runs with the number expected from its jobs' failure rates on other machines.

    Includes only failed or finished runs, and only for jobs that also have such runs on other machines.
    An excess_ratio above 1 means more failures than the job mix explains. Add-one smoothing is applied
    to the numerator and denominator to stabilize small counts.
    """
    failed_or_finished_runs = build_runs(task_events, "machine_id").filter(
        isnotnull("machine_id") & col("end_type").isin(FAIL, FINISH)
    )
    n_runs = col("n_runs")
    n_failed = col("n_failed")
    counts = count("*").alias("n_runs"), count_if(col("end_type") == FAIL).alias(
        "n_failed"
    )
    per_job_machine = failed_or_finished_runs.groupBy("job_id", "machine_id").agg(
        *counts
    )
    job_groups = groups_of(task_events, "job_id")
    job_totals = {"job_runs": group_sum(n_runs), "job_failed": group_sum(n_failed)}
    with_job_totals = with_window_columns(
        job_groups.keep(per_job_machine), job_groups, ["machine_id"], **job_totals
    )
    baseline_failure_rate = (col("job_failed") - n_failed) / (col("job_runs") - n_runs)
    return (
        with_job_totals.filter(col("job_runs") > n_runs)
        .groupBy("machine_id")
        .agg(
            F.sum(n_runs).alias("n_runs"),
            F.sum(n_failed).alias("n_failed"),
            count_if(n_failed > 0).alias("n_failed_jobs"),
            F.sum(n_runs * baseline_failure_rate).alias("expected"),
        )
        .withColumn("excess_ratio", (n_failed + 1) / (col("expected") + 1))
    )
