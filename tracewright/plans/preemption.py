"""Eviction cause classification and preemption cascade analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    least,
    lit,
    row_number,
    struct,
    when,
)

from tracewright.functions.events import is_event
from tracewright.functions.time import before_trace_end, period_index
from tracewright.operators.frames import explode_records, make_struct, union_by_name
from tracewright.operators.graphs import find_roots
from tracewright.operators.groups import Groups, groups_of
from tracewright.operators.ordered import (
    next_non_null,
    with_window_columns,
    previous_non_null,
)
from tracewright.sources.scratch import materialize
from tracewright.trace import (
    EVICT,
    MINUTE_US,
    REMOVE,
    SCHEDULE,
    SECOND_US,
    TASK_KEY_COLUMNS,
)

_EVICTION_COLUMNS = (*TASK_KEY_COLUMNS, "ts_us", "machine_id", "priority")


def eviction_causes(
    task_events: DataFrame,
    machine_events: DataFrame,
    removal_span_us: int = MINUTE_US,
    preemption_span_us: int = SECOND_US,
) -> DataFrame:
    """Label each eviction with its likely cause, using the first matching rule.

    'machine_removed': the machine was removed within `removal_span_us` before or after the eviction.
    'preempted': a higher-priority task was scheduled on the machine within `preemption_span_us` after it.
    'other': anything else.
    """
    machine_groups = groups_of([task_events, machine_events], "machine_id")
    removals = machine_events.filter(before_trace_end() & is_event(REMOVE)).select(
        "machine_id", "ts_us", col("ts_us").alias("removal_us")
    )
    evictions = materialize(_evictions(task_events))
    timeline = union_by_name(
        _with_preemption_flag(
            evictions, task_events, machine_groups, preemption_span_us
        ),
        removals,
    )
    with_removals = with_window_columns(
        timeline,
        machine_groups,
        ["ts_us"],
        before_us=previous_non_null("removal_us"),
        after_us=next_non_null("removal_us"),
    )
    removal_gap_us = least(
        col("ts_us") - col("before_us"), col("after_us") - col("ts_us")
    )
    cause = when(removal_gap_us <= removal_span_us, "machine_removed").when(
        col("preempted"), "preempted"
    )
    classified = with_removals.filter(col("removal_us").isNull()).select(
        *_EVICTION_COLUMNS, cause.alias("cause")
    )
    return union_by_name(
        classified, evictions.filter(col("machine_id").isNull())
    ).fillna({"cause": "other"})


def preemption_cascades(task_events: DataFrame, span_us: int = SECOND_US) -> DataFrame:
    """Return each preemption with its cascade depth and the root task that started the cascade.

    A preemption continues a cascade if the preempting task's most recent prior eviction was also a
    preemption.
    """
    evictions = materialize(_evictions(task_events))
    with_preemptor = materialize(
        _with_preempting_task(
            evictions, task_events, groups_of(task_events, "machine_id"), span_us
        )
    )
    node = struct(*TASK_KEY_COLUMNS, "ts_us")
    is_preempted = col("by").isNotNull()

    # A task's history combines its own evictions with those it caused. The latter sort first on timestamp ties.
    own_evictions = union_by_name(
        with_preemptor, evictions.filter(col("machine_id").isNull())
    ).select(
        *TASK_KEY_COLUMNS,
        "ts_us",
        make_struct(preemption=when(is_preempted, node)).alias("eviction"),
    )
    caused_evictions = with_preemptor.filter(is_preempted).select(
        "by.*", "ts_us", node.alias("node")
    )
    history = with_window_columns(
        union_by_name(own_evictions, caused_evictions),
        groups_of([own_evictions, caused_evictions], *TASK_KEY_COLUMNS),
        ["ts_us", col("node").isNull()],
        eviction=previous_non_null("eviction"),
    )

    # Each cascade is rooted at a synthetic node for the initiating task, identified by a null timestamp.
    root_node = struct(*TASK_KEY_COLUMNS, lit(None).cast("long").alias("ts_us"))
    edges = history.filter(col("node").isNotNull()).select(
        "node",
        coalesce("eviction.preemption", root_node).alias("parent"),
        col("eviction.preemption").isNull().alias("parent_is_root"),
        *(col(name).alias(f"by_{name}") for name in TASK_KEY_COLUMNS),
    )
    return find_roots(edges).select(
        "node.*",
        *(f"by_{name}" for name in TASK_KEY_COLUMNS),
        col("hops").cast("int").alias("depth"),
        *(col(f"root.{name}").alias(f"root_{name}") for name in TASK_KEY_COLUMNS),
    )


def _evictions(task_events: DataFrame) -> DataFrame:
    return (
        task_events.filter(before_trace_end() & is_event(EVICT))
        .groupBy(*TASK_KEY_COLUMNS, "ts_us")
        .agg(
            F.min("machine_id").alias("machine_id"), F.min("priority").alias("priority")
        )
    )


def _placements(task_events: DataFrame) -> DataFrame:
    schedule_events = task_events.filter(
        before_trace_end() & is_event(SCHEDULE) & col("machine_id").isNotNull()
    )
    return schedule_events.select(
        *TASK_KEY_COLUMNS, "ts_us", "machine_id", col("priority").alias("level")
    )


def _with_preemption_flag(
    evictions: DataFrame, task_events: DataFrame, machine_groups: Groups, span_us: int
) -> DataFrame:
    """Return the evictions that have a machine ID, with a `preempted` flag.

    The flag is true if another, higher-priority task was scheduled on the machine within the next `span_us`.
    That range covers the end of one time bucket and the start of the next. Per bucket and priority, it is enough
    to keep the last two tasks scheduled in it and the first two after it, as one may be the evicted task.
    """
    ts = col("ts_us")
    bucket = period_index("ts_us", span_us + 1)
    bucket_groups = machine_groups.subdivided("cell")
    evictions = evictions.filter(col("machine_id").isNotNull()).withColumn(
        "cell", bucket
    )
    bucket_entries = explode_records(
        make_struct(cell=bucket, after=False, distance=-ts),
        make_struct(cell=bucket - 1, after=True, distance=ts),
    )
    placements = _placements(task_events).select(
        "machine_id", "level", struct(*TASK_KEY_COLUMNS).alias("rival"), bucket_entries
    )
    partition_keys = [*bucket_groups.keys, "after", "level"]
    candidates = (
        bucket_groups.gather(
            bucket_groups.lookup(
                placements, evictions.select(*bucket_groups.keys), "left_semi"
            )
        )
        .groupBy(*partition_keys, "rival")
        .agg(F.min("distance").alias("distance"))
        .withColumn(
            "place",
            row_number().over(Window.partitionBy(*partition_keys).orderBy("distance")),
        )
        .filter(col("place") <= 2)
    )
    is_within_span = (F.abs("distance") - ts).between(0, span_us)
    is_preemptor = (
        is_within_span
        & (col("level") > col("priority"))
        & (col("rival") != struct(*TASK_KEY_COLUMNS))
    )
    joined = bucket_groups.lookup(evictions, candidates, "left")
    return joined.groupBy(*_EVICTION_COLUMNS, "cell").agg(
        bool_or(is_preemptor).alias("preempted")
    )


def _with_preempting_task(
    evictions: DataFrame, task_events: DataFrame, machine_groups: Groups, span_us: int
) -> DataFrame:
    """Return the evictions that have a machine ID, with the preempting task, if any, in `by`.

    The preempting task is the first other, higher-priority task scheduled on the machine within the next
    `span_us`. To avoid a pairwise join with placements, each eviction looks up the few higher priorities
    scheduled around its timestamp and is merged into each priority's timeline to find the next placement.
    """
    evictions = evictions.filter(col("machine_id").isNotNull())
    placements = _placements(task_events)

    # A span overlaps the time bucket it starts in and at most the next one.
    bucket = period_index("ts_us", span_us + 1)
    bucket_groups = machine_groups.subdivided("cell")
    bucketed_evictions = evictions.withColumn(
        "cell", explode(array(bucket, bucket + 1))
    )
    eviction_buckets = bucketed_evictions.select(*bucket_groups.keys).distinct()
    candidates = materialize(
        bucket_groups.lookup(
            placements.withColumn("cell", bucket), eviction_buckets, "left_semi"
        )
    )
    priority_levels = candidates.select(*bucket_groups.keys, "level").distinct()
    probes = bucket_groups.lookup(bucketed_evictions, priority_levels).filter(
        col("level") > col("priority")
    )

    # If the next placement is the evicted task itself, skip its consecutive placements and take the one after.
    task = struct(*TASK_KEY_COLUMNS)
    is_placement = col("priority").isNull()
    priority_groups = machine_groups.subdivided("level")
    order_by = ["ts_us", is_placement, *TASK_KEY_COLUMNS]
    placement = when(is_placement, make_struct(ts_us=col("ts_us"), task=task))
    timeline = with_window_columns(
        machine_groups.gather(union_by_name(probes, candidates)),
        priority_groups,
        order_by,
        next=next_non_null(placement),
    )
    next_if_other = when(col("next.task") != task, col("next"))
    timeline = with_window_columns(
        timeline,
        priority_groups,
        order_by,
        after_streak=next_non_null(when(is_placement, next_if_other)),
    )

    matches = timeline.filter(~is_placement).select(
        *_EVICTION_COLUMNS, coalesce(next_if_other, "after_streak").alias("rival")
    )
    matches_in_span = matches.filter(col("rival.ts_us") - col("ts_us") <= span_us)
    return (
        union_by_name(machine_groups.gather(evictions), matches_in_span)
        .groupBy(*_EVICTION_COLUMNS)
        .agg(F.min("rival")["task"].alias("by"))
    )
