"""Eviction rates, time to eviction and recovery after eviction."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    grouping,
    product,
    struct,
    when,
)

from tracewright.functions.aggregates import min_if
from tracewright.functions.events import is_event
from tracewright.functions.time import during_trace, period_index
from tracewright.operators.groups import groups_of
from tracewright.operators.ordered import next_non_null, with_window_columns
from tracewright.plans.capacity import get_trace_horizon
from tracewright.plans.lifecycle import aggregate_by_task_timestamp, build_runs
from tracewright.plans.scheduling import class_counts
from tracewright.trace import EVICT, FINISH, MINUTE_US, SCHEDULE, TASK_KEY_COLUMNS


def eviction_rate_by_class(
    job_events: DataFrame | None,
    task_events: DataFrame | None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Compute the fraction of events that are evictions and of entities ever evicted, by level and scheduling class.

    Only one event log is required; pass None for the other. Pass `counts` to reuse a precomputed
    `class_counts` result for these logs.
    """
    counts = class_counts(job_events, task_events) if counts is None else counts
    return (
        counts.withColumn("probability", col("n_evictions") / col("n_events"))
        .withColumn("entity_probability", col("n_evicted_entities") / col("n_entities"))
        .drop("n_entities", "n_evicted_entities")
        .orderBy("level", "scheduling_class")
    )


def eviction_rate_by_priority(task_events: DataFrame) -> DataFrame:
    """Compute task eviction rates by scheduling class and priority, by each dimension alone, and overall.

    A task whose class or priority changes is counted once in each group it appears in.
    """
    dimensions = ["scheduling_class", "priority"]
    sums = [F.sum(name).alias(name) for name in ("n_events", "n_evictions")]
    by_class, by_priority = (grouping(name) == 0 for name in dimensions)
    breakdown = (
        when(by_class & by_priority, "both")
        .when(by_class, "class")
        .when(by_priority, "priority")
    )
    per_task = (
        task_events.groupBy(*TASK_KEY_COLUMNS, *dimensions)
        .agg(
            count("*").alias("n_events"), count_if(is_event(EVICT)).alias("n_evictions")
        )
        .groupingSets(
            [
                [*TASK_KEY_COLUMNS, *grouping_set]
                for grouping_set in (dimensions, dimensions[:1], dimensions[1:], [])
            ],
            *TASK_KEY_COLUMNS,
            *dimensions,
        )
        .agg(breakdown.otherwise("all").alias("breakdown"), *sums)
    )
    return per_task.groupBy("breakdown", *dimensions).agg(
        *sums,
        (F.sum("n_evictions") / F.sum("n_events")).alias("probability"),
        count("*").alias("n_tasks"),
        count_if(col("n_evictions") > 0).alias("n_evicted_tasks"),
    )


def eviction_recovery(task_events: DataFrame) -> DataFrame:
    """Summarize rescheduling delay, same-machine placements and completions after eviction, by priority."""
    task_groups = groups_of(task_events, *TASK_KEY_COLUMNS)
    history = aggregate_by_task_timestamp(
        task_events.filter(is_event(SCHEDULE, EVICT, FINISH)),
        task_groups,
        started=bool_or(is_event(SCHEDULE)),
        evicted=bool_or(is_event(EVICT)),
        finished=bool_or(is_event(FINISH)),
        placed_on=min_if("machine_id", is_event(SCHEDULE)),
        evicted_from=min_if("machine_id", is_event(EVICT)),
        priority=min_if("priority", is_event(EVICT)),
    )
    evictions = with_window_columns(
        history,
        task_groups,
        ["ts_us"],
        replacement=next_non_null(when(col("started"), struct("ts_us", "placed_on"))),
        finish_us=next_non_null(when(col("finished"), col("ts_us"))),
    ).filter("evicted")
    reschedule_delay = col("replacement.ts_us") - col("ts_us")
    return evictions.groupBy("priority").agg(
        count("*").alias("n_evictions"),
        count("replacement").alias("n_rescheduled"),
        count_if(col("replacement.placed_on") == col("evicted_from")).alias(
            "n_same_machine"
        ),
        avg(reschedule_delay).alias("avg_gap_us"),
        F.max(reschedule_delay).alias("max_gap_us"),
        count("finish_us").alias("n_finished"),
    )


def eviction_survival(task_events: DataFrame) -> DataFrame:
    """Estimate Kaplan-Meier survival curves for time to eviction, by scheduling class.

    `survival` is the probability that a run lasts beyond a given minute without being evicted. Runs that
    end for another reason, or are still active at the last event in the log, are right-censored. The
    window functions process one row per class and minute, regardless of the number of runs.
    """
    events = task_events.filter(during_trace())
    duration = coalesce("end_us", get_trace_horizon(events).scalar()) - col("start_us")
    duration_counts = (
        build_runs(events, "scheduling_class")
        .withColumn("minute", period_index(duration, MINUTE_US))
        .groupBy("scheduling_class", "minute")
        .agg(count("*").alias("n_runs"), count_if("evicted").alias("n_evicted"))
    )
    class_window = Window.partitionBy("scheduling_class")
    at_risk = F.sum("n_runs").over(class_window.orderBy(desc("minute")))
    survival = product(1 - col("n_evicted") / col("n_at_risk")).over(
        class_window.orderBy("minute")
    )
    return (
        duration_counts.select(
            "scheduling_class", "minute", at_risk.alias("n_at_risk"), "n_evicted"
        )
        .filter(col("n_evicted") > 0)
        .withColumn("survival", survival)
    )
