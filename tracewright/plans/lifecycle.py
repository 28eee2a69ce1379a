"""Task runs and their outcomes, reconstructed from task events.

The log contains duplicate rows and multiple events for the same task and timestamp, so events are
aggregated to one row per task and timestamp before they are ordered.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    struct,
    when,
)

from tracewright.functions.aggregates import max_if, min_if
from tracewright.functions.events import is_event
from tracewright.functions.statistics import percent
from tracewright.functions.time import before_trace_end, during_trace
from tracewright.operators.frames import make_struct
from tracewright.operators.groups import Groups, groups_of
from tracewright.operators.ordered import (
    forward_fill,
    next_non_null,
    with_window_columns,
    previous_non_null,
    running_count,
)
from tracewright.operators.ranks import cumulative_distribution, median
from tracewright.sources.scratch import materialize
from tracewright.trace import (
    TERMINAL_EVENTS,
    EVICT,
    FAIL,
    FINISH,
    INTERRUPTION_EVENTS,
    SCHEDULE,
    SUBMIT,
    TASK_KEY_COLUMNS,
)


def aggregate_by_task_timestamp(
    task_events: DataFrame, tasks: Groups, **aggregations: Column
) -> DataFrame:
    """Compute the named aggregations per task and ts_us, for events before the end of the trace."""
    events = tasks.gather(task_events.filter(before_trace_end()))
    return events.groupBy(*TASK_KEY_COLUMNS, "ts_us").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )


def build_runs(
    task_events: DataFrame, *attributes: str, with_waits: bool = False
) -> DataFrame:
    """Return one row per run with the task key, run_no, start_us, end_us, end_type, evicted and `attributes`.

    A run starts at a SCHEDULE event and takes the minimum value of each attribute logged at that time.
    It ends at the task's next terminal or SCHEDULE event, with ties resolved by the highest event type;
    the end columns are null if there is none. `with_waits` adds wait_us, the time since the task's
    latest SUBMIT, provided that it came after the start of the previous run.
    """
    task_groups = groups_of(task_events, *TASK_KEY_COLUMNS)
    event_types = (
        (SUBMIT, SCHEDULE, *TERMINAL_EVENTS)
        if with_waits
        else (SCHEDULE, *TERMINAL_EVENTS)
    )
    history = aggregate_by_task_timestamp(
        task_events.filter(is_event(*event_types)),
        task_groups,
        submitted=bool_or(is_event(SUBMIT)),
        started=bool_or(is_event(SCHEDULE)),
        evicted=bool_or(is_event(EVICT)),
        end_type=max_if("event_type", ~is_event(SUBMIT)),
        **{name: min_if(name, is_event(SCHEDULE)) for name in attributes},
    )
    ts_us = col("ts_us")
    is_run_start = col("started")
    end_event = when(
        col("end_type").isNotNull(),
        struct(ts_us.alias("end_us"), "end_type", "evicted"),
    )
    window_columns = {
        "run_no": running_count(is_run_start),
        "ending": next_non_null(end_event),
    }
    output_columns = [
        *TASK_KEY_COLUMNS,
        col("run_no").cast("int"),
        *attributes,
        ts_us.alias("start_us"),
        "ending.*",
    ]
    if with_waits:
        window_columns["submit_us"] = forward_fill(when(col("submitted"), ts_us))
        window_columns["last_start_us"] = previous_non_null(when(is_run_start, ts_us))
        is_new_submission = col("last_start_us").isNull() | (
            col("submit_us") > col("last_start_us")
        )
        output_columns.append(
            when(is_new_submission, ts_us - col("submit_us")).alias("wait_us")
        )
    return (
        with_window_columns(history, task_groups, ["ts_us"], **window_columns)
        .filter(is_run_start)
        .select(*output_columns)
    )


def task_runs(task_events: DataFrame) -> DataFrame:
    """Return every task run with its wait time, machine, duration and end event type.

    An end_type of 1 (SCHEDULE) means the task was rescheduled with no terminal event logged in between.
    """
    return build_runs(task_events, "machine_id", with_waits=True).select(
        *TASK_KEY_COLUMNS,
        "run_no",
        "machine_id",
        "start_us",
        "end_us",
        "end_type",
        (col("end_us") - col("start_us")).alias("duration_us"),
        "wait_us",
    )


def task_interruption_rate(task_events: DataFrame) -> DataFrame:
    """Return a single row counting tasks ever evicted, failed, killed or lost, and tasks that finished uninterrupted."""
    per_task = task_events.groupBy(*TASK_KEY_COLUMNS).agg(
        bool_or(is_event(*INTERRUPTION_EVENTS)).alias("interrupted"),
        bool_or(is_event(FINISH)).alias("finished"),
    )
    return per_task.agg(
        count("*").alias("n_tasks"),
        count_if("interrupted").alias("n_interrupted"),
        percent(count_if("interrupted"), count("*")).alias("pct_interrupted"),
        count_if(col("finished") & ~col("interrupted")).alias("n_finished_clean"),
    )


def crash_loops(task_events: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find streaks of at least `min_failures` failures of a task with no other terminal event in between.

    next_type is the terminal event type that ended the streak, or null if the streak may be ongoing.
    """
    task_groups = groups_of(task_events, *TASK_KEY_COLUMNS)
    terminal_events = aggregate_by_task_timestamp(
        task_events.filter(is_event(*TERMINAL_EVENTS)),
        task_groups,
        event_type=F.max("event_type"),
        machine_id=F.min("machine_id"),
    )
    # Failures in a streak share the same next non-FAIL terminal event, so use it as the grouping key.
    non_failure_event = when(
        ~is_event(FAIL), make_struct(next_us=col("ts_us"), next_type=col("event_type"))
    )
    failures = with_window_columns(
        terminal_events, task_groups, ["ts_us"], after=next_non_null(non_failure_event)
    ).filter(is_event(FAIL))
    return (
        failures.select(*TASK_KEY_COLUMNS, "ts_us", "machine_id", "after.*")
        .groupBy(*TASK_KEY_COLUMNS, "next_us", "next_type")
        .agg(
            F.min("ts_us").alias("first_us"),
            F.max("ts_us").alias("last_us"),
            count("*").alias("n_failures"),
            count_distinct("machine_id").alias("n_machines"),
        )
        .filter(col("n_failures") >= min_failures)
        .select(
            *TASK_KEY_COLUMNS,
            "first_us",
            "last_us",
            "n_failures",
            "n_machines",
            "next_type",
        )
    )


def straggler_tasks(
    task_events: DataFrame, min_tasks: int = 5, factor: float = 1.5
) -> DataFrame:
    """Find tasks whose duration exceeds `factor` times their job's median.

    Duration is the time between a task's first FINISH and the latest SCHEDULE before it. Only jobs
    with at least `min_tasks` measured durations are included.
    """
    task_groups = groups_of(task_events, *TASK_KEY_COLUMNS)
    history = aggregate_by_task_timestamp(
        task_events.filter(during_trace() & is_event(SCHEDULE, FINISH)),
        task_groups,
        started=bool_or(is_event(SCHEDULE)),
        finished=bool_or(is_event(FINISH)),
        machine_id=min_if("machine_id", is_event(SCHEDULE)),
    )
    with_previous_start = with_window_columns(
        history,
        task_groups,
        ["ts_us"],
        start=previous_non_null(when(col("started"), struct("ts_us", "machine_id"))),
        n_finishes=running_count(col("finished")),
    )
    first_finishes = with_previous_start.filter(
        col("finished") & (col("n_finishes") == 1) & col("start").isNotNull()
    )
    task_durations = materialize(
        first_finishes.select(
            *TASK_KEY_COLUMNS,
            "start.machine_id",
            (col("ts_us") - col("start.ts_us")).alias("duration_us"),
        )
    )

    job_groups = groups_of(task_durations, "job_id")
    job_medians = (
        cumulative_distribution(
            job_groups.gather(task_durations), job_groups, "duration_us"
        )
        .filter(col("n_total") >= min_tasks)
        .groupBy("job_id")
        .agg(median().alias("median_us"))
    )
    return (
        job_groups.lookup(task_durations, job_medians)
        .filter(col("duration_us") > factor * col("median_us"))
        .withColumn("slowdown", col("duration_us") / col("median_us"))
    )
