"""Scheduler workload and scheduling delay analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    pmod,
    when,
    zeroifnull,
)

from tracewright.functions.events import is_event
from tracewright.functions.time import before_trace_end, during_trace, ceil_period_index
from tracewright.operators.frames import union_by_name
from tracewright.operators.groups import groups_of
from tracewright.operators.intervals import count_points_inside
from tracewright.operators.ranks import cumulative_distribution, percentile
from tracewright.operators.timeline import totals_over_time
from tracewright.plans.capacity import get_trace_horizon
from tracewright.plans.lifecycle import build_runs
from tracewright.sources.scratch import materialize
from tracewright.trace import (
    EVICT,
    LIFE_CYCLE_ORDER,
    PENDING_EVENTS,
    RUNNING_EVENTS,
    SCHEDULE,
    SLOT_US,
    TASK_KEY_COLUMNS,
)

_ENDED, _PENDING, _RUNNING = _STATES = range(3)


def class_counts(
    job_events: DataFrame | None, task_events: DataFrame | None
) -> DataFrame:
    """Count events, evictions, entities and evicted entities per level ('job' or 'task') and scheduling class.

    An entity logged under multiple classes is counted in each. A level is omitted if its log is None.
    """
    logs = {"job": job_events, "task": task_events}
    events = union_by_name(
        *(
            log.withColumn("level", lit(level))
            for level, log in logs.items()
            if log is not None
        )
    )
    entity_keys = [name for name in TASK_KEY_COLUMNS if name in events.columns]
    entity_counts = events.groupBy("level", "scheduling_class", *entity_keys).agg(
        count("*").alias("n_events"), count_if(is_event(EVICT)).alias("n_evictions")
    )
    return entity_counts.groupBy("level", "scheduling_class").agg(
        F.sum("n_events").alias("n_events"),
        F.sum("n_evictions").alias("n_evictions"),
        count("*").alias("n_entities"),
        count_if(col("n_evictions") > 0).alias("n_evicted_entities"),
    )


def scheduling_class_distribution(
    job_events: DataFrame | None,
    task_events: DataFrame | None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Return the distribution of jobs, tasks and their events by scheduling class. Only one log is required.

    Pass `counts` to reuse a precomputed `class_counts` result for these logs.
    """
    counts = class_counts(job_events, task_events) if counts is None else counts
    return counts.select("level", "scheduling_class", "n_events", "n_entities").orderBy(
        "level", "scheduling_class"
    )


def scheduling_delay(task_events: DataFrame) -> DataFrame:
    """Compute the mean, exact percentiles and maximum of the submission-to-placement delay per priority."""
    priority_groups = groups_of(task_events.filter(is_event(SCHEDULE)), "priority")
    placements = build_runs(
        task_events.filter(during_trace()), "priority", with_waits=True
    ).select("priority", "wait_us")
    wait_distribution = cumulative_distribution(
        priority_groups.keep(placements.dropna()), priority_groups, "wait_us"
    )
    return wait_distribution.groupBy("priority").agg(
        F.sum("n").alias("n_waits"),
        (F.sum(col("value").cast("double") * col("n")) / F.sum("n")).alias("avg_us"),
        *(percentile(pct).alias(f"p{pct}_us") for pct in (50, 90, 99)),
        F.max("value").alias("max_us"),
    )


def task_queue_timeline(task_events: DataFrame, step_us: int = SLOT_US) -> DataFrame:
    """Count pending and running tasks at every multiple of `step_us`.

    When a task's events share a timestamp, running takes precedence over pending, and pending over ended.
    """
    events = task_events.filter(before_trace_end() & is_event(*LIFE_CYCLE_ORDER))
    state = (
        when(is_event(*RUNNING_EVENTS), _RUNNING)
        .when(is_event(*PENDING_EVENTS), _PENDING)
        .otherwise(_ENDED)
    )
    # Pack the offset within the step and the state into one integer so Spark can aggregate without sorting.
    packed = pmod(col("ts_us") - 1, lit(step_us)) * len(_STATES) + state
    states = (
        groups_of(task_events, *TASK_KEY_COLUMNS)
        .gather(events)
        .groupBy(*TASK_KEY_COLUMNS, ceil_period_index("ts_us", step_us).alias("tick"))
        .agg((F.max(packed) % len(_STATES)).alias("state"))
    )
    return totals_over_time(
        states,
        TASK_KEY_COLUMNS,
        step_us,
        get_trace_horizon(events).first().horizon_us,
        n_pending=(col("state") == _PENDING).cast("long"),
        n_running=(col("state") == _RUNNING).cast("long"),
    )


def priority_inversions(task_events: DataFrame) -> DataFrame:
    """Count the lower-priority placements strictly within each wait from submission to placement.

    To avoid a range join between waits and placements, each wait is evaluated once against the timeline
    of every lower priority. A scheduler has only about a dozen priority levels.
    """
    placements = build_runs(
        task_events.filter(during_trace()), "priority", with_waits=True
    )
    placed_us = col("start_us")
    placements = placements.select(
        *TASK_KEY_COLUMNS, "priority", placed_us - col("wait_us"), placed_us
    )
    placements = materialize(
        placements.toDF(*TASK_KEY_COLUMNS, "priority", "start_us", "end_us")
    )
    waits = placements.dropna(subset="start_us")

    probes = waits.withColumn(
        "levels", placements.agg(collect_set("priority")).scalar()
    )
    probes = probes.select(*waits.columns, explode("levels").alias("level")).filter(
        col("level") < col("priority")
    )
    points = placements.select(
        col("priority").alias("level"), col("end_us").alias("ts_us")
    )
    inversion_counts = count_points_inside(
        probes,
        points,
        groups_of([probes, points], "level"),
        keep_empty=False,
        n=lit(True),
    )
    wait_keys = (
        *TASK_KEY_COLUMNS,
        col("end_us").alias("placed_us"),
        col("start_us").alias("submit_us"),
        "priority",
    )
    aggregates = zeroifnull(F.sum("n")).alias("n_overtakers"), F.min("level").alias(
        "lowest_priority"
    )
    return union_by_name(waits, inversion_counts).groupBy(*wait_keys).agg(*aggregates)
