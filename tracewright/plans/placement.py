"""Task placement analysis: job locality, colocation and anti-affinity violations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    bitwise_not,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    getbit,
    greatest,
    isnull,
    least,
    lit,
    nvl,
    sequence,
    shiftleft,
    when,
)

from tracewright.functions.aggregates import min_if
from tracewright.functions.bits import WORD_BITS, highest_set_bit, bit_mask
from tracewright.functions.events import is_event
from tracewright.functions.statistics import percent, varies
from tracewright.functions.time import period_index
from tracewright.operators.frames import explode_records, make_struct
from tracewright.operators.groups import Groups, groups_of, measure_join_groups
from tracewright.operators.intervals import count_nested_intervals
from tracewright.operators.ordered import (
    next_non_null,
    group_sum,
    with_window_columns,
    running_count,
)
from tracewright.plans.lifecycle import build_runs
from tracewright.sources.scratch import materialize
from tracewright.trace import (
    AFTER_TRACE_US,
    TERMINAL_EVENTS,
    SCHEDULE,
    SLOT_US,
    TASK_KEY_COLUMNS,
)


def job_spread(task_events: DataFrame) -> DataFrame:
    """Count the distinct tasks and machines per job, ordered by job ID.

    n_machines counts a null machine_id (unplaced) as one extra machine; n_placed_machines excludes nulls.
    """
    placed_machine_count = count_distinct("machine_id")
    job_counts = task_events.groupBy("job_id").agg(
        count_distinct("task_index").alias("n_tasks"),
        (placed_machine_count + bool_or(col("machine_id").isNull()).cast("long")).alias(
            "n_machines"
        ),
        placed_machine_count.alias("n_placed_machines"),
    )
    return job_counts.orderBy("job_id")


def job_spread_preview(task_events: DataFrame, n_jobs: int = 20) -> DataFrame:
    """Return `job_spread` for the `n_jobs` lowest job IDs, filtering first so only their events are shuffled."""
    lowest_job_ids = (
        task_events.select("job_id").distinct().orderBy("job_id").limit(n_jobs)
    )
    return job_spread(task_events.join(lowest_job_ids, "job_id", "left_semi")).limit(
        n_jobs
    )


def job_shapes(task_events: DataFrame) -> DataFrame:
    """Flag whether each job has multiple tasks and multiple machines, with and without counting null as a machine."""
    has_multiple_machines = coalesce(varies("machine_id"), lit(False))
    return task_events.groupBy("job_id").agg(
        varies("task_index").alias("multi_task"),
        (has_multiple_machines | varies(isnull("machine_id"))).alias("multi_machine"),
        has_multiple_machines.alias("multi_machine_placed"),
    )


def job_locality(task_events: DataFrame) -> DataFrame:
    """Return a one-row summary of how many jobs have multiple tasks on multiple machines.

    A single task that migrates does not count as spread. Columns ending in `_placed` ignore null machine IDs.
    """
    multi_task = col("multi_task")
    metrics = [count("*").alias("n_jobs"), count_if(multi_task).alias("n_multi_task")]
    for suffix in ("", "_placed"):
        spread_count = count_if(multi_task & col(f"multi_machine{suffix}"))
        metrics += [
            spread_count.alias(f"n_spread{suffix}"),
            percent(spread_count, count("*")).alias(f"pct_of_jobs{suffix}"),
            percent(spread_count, count_if(multi_task)).alias(
                f"pct_of_multi_task{suffix}"
            ),
        ]
    return job_shapes(task_events).agg(*metrics)


def job_cotenancy(task_usage: DataFrame) -> DataFrame:
    """Return each job's total and shared machine-slot counts, and its mean and maximum number of co-tenant jobs.

    A machine-slot ("place" in column names) is one machine in a five-minute slot. Jobs are only counted
    per machine-slot, so the cost is linear regardless of how many jobs share one.
    """
    occupancy = task_usage.select(
        "machine_id", period_index("start_us", SLOT_US).alias("slot"), "job_id"
    )
    slot_groups = groups_of(occupancy, "machine_id", "slot")
    job_counts = with_window_columns(
        slot_groups.gather(occupancy).distinct(),
        slot_groups,
        ["job_id"],
        n_jobs=group_sum(lit(1)),
    )
    cotenant_count = col("n_jobs") - 1
    return job_counts.groupBy("job_id").agg(
        count("*").alias("n_places"),
        count_if(cotenant_count > 0).alias("n_shared_places"),
        avg(cotenant_count).alias("avg_cotenants"),
        F.max(cotenant_count).alias("max_cotenants"),
    )


def job_colocation(task_usage: DataFrame) -> DataFrame:
    """Return every pair of jobs that share machine-slots, with their Jaccard similarity.

    Output is quadratic in the jobs per machine-slot, so prefer `job_cotenancy` for a full trace. Cost scales
    with the output: a job's slots on a machine are packed into bitmasks, and two jobs are joined only on a
    slot where one arrives while the other is present. Jobs that never overlap are never compared, and a
    long contiguous overlap produces a single match.
    """
    slot = period_index("start_us", SLOT_US)
    slot_masks = materialize(
        task_usage.groupBy(
            "machine_id", period_index(slot, WORD_BITS).alias("block"), "job_id"
        ).agg(bit_or(bit_mask(slot)).alias("slots"))
    )
    occupancy = slot_masks.withColumn(
        "bit", explode(sequence(lit(0), highest_set_bit("slots")))
    )
    occupancy = occupancy.filter(getbit("slots", "bit") == 1)
    occupancy = occupancy.withColumn(
        "enters", getbit(shiftleft("slots", 1), "bit") == 0
    )
    arrivals = (
        occupancy.filter("enters")
        .drop("enters")
        .withColumnsRenamed({"job_id": "other_id", "slots": "other_slots"})
    )

    # Deduplicate matches between two masks by keeping the one in their first shared slot.
    shared_mask = col("slots").bitwiseAND(col("other_slots"))
    earlier_mask = bitwise_not(
        call_function("shiftleft", lit(-1).cast("long"), col("bit"))
    )
    pairs = (
        measure_join_groups(occupancy, arrivals, "machine_id", "block", "bit")
        .lookup(occupancy, arrivals)
        .filter(
            (shared_mask.bitwiseAND(earlier_mask) == 0)
            & (~col("enters") | (col("job_id") < col("other_id")))
        )
        .groupBy(
            least("job_id", "other_id").alias("job_a"),
            greatest("job_id", "other_id").alias("job_b"),
        )
        .agg(
            F.sum(bit_count(shared_mask)).alias("n_shared"),
            count_distinct("machine_id").alias("n_machines"),
        )
    )

    job_groups = groups_of(slot_masks, "job_id")
    slot_counts = slot_masks.groupBy("job_id").agg(F.sum(bit_count("slots")))
    for side in "ab":
        keyed_pairs = pairs.withColumn("job_id", col(f"job_{side}"))
        pairs = job_groups.lookup(
            keyed_pairs, slot_counts.toDF("job_id", f"places_{side}")
        )
    union_size = col("places_a") + col("places_b") - col("n_shared")
    return pairs.select(
        "job_a",
        "job_b",
        "n_shared",
        "n_machines",
        (col("n_shared") / union_size).alias("jaccard"),
    )


def placement_violations(task_events: DataFrame) -> DataFrame:
    """Return runs that violated their anti-affinity constraint by sharing a machine with another task of their job.

    Avoids a self-join on runs. A task's runs do not overlap each other, so the number of distinct other
    tasks equals the number of overlapping runs, minus one for each time a task left the machine and
    returned during the run.
    """
    runs = materialize(
        build_runs(
            _filter_constrained_job_events(task_events), "machine_id", "has_constraint"
        )
        .filter(col("machine_id").isNotNull())
        .select(
            *TASK_KEY_COLUMNS,
            "machine_id",
            "has_constraint",
            "start_us",
            nvl("end_us", lit(AFTER_TRACE_US)).alias("end_us"),
        )
    )
    groups = groups_of(runs, "job_id", "machine_id")
    violations = _count_constrained_run_overlaps(runs, groups).filter(
        col("n_other_runs") > 0
    )
    run_gaps = (
        with_window_columns(
            groups.gather(runs),
            groups.subdivided("task_index"),
            ["start_us"],
            back_us=next_non_null("start_us"),
        )
        .filter(col("back_us").isNotNull())
        .select(
            *groups.keys,
            col("end_us").alias("start_us"),
            col("back_us").alias("end_us"),
        )
    )
    return count_nested_intervals(violations, run_gaps, groups, "n_returns").select(
        *TASK_KEY_COLUMNS,
        "start_us",
        "machine_id",
        (col("n_other_runs") - col("n_returns")).alias("n_other_tasks"),
        "first_overlap_us",
    )


def _filter_constrained_job_events(task_events: DataFrame) -> DataFrame:
    """Return the schedule and terminal events of jobs that have a placement constraint.

    Few jobs have constraints. If there are too many IDs to broadcast, adaptive query execution splits skewed keys.
    """
    events = task_events.select(
        *TASK_KEY_COLUMNS, "ts_us", "event_type", "machine_id", "has_constraint"
    )
    job_ids = materialize(
        events.filter(is_event(SCHEDULE) & (col("has_constraint") == 1))
        .select("job_id")
        .distinct()
    )
    return materialize(
        events.filter(is_event(SCHEDULE, *TERMINAL_EVENTS)).join(
            job_ids, "job_id", "left_semi"
        )
    )


def _count_constrained_run_overlaps(runs: DataFrame, groups: Groups) -> DataFrame:
    """For each constrained run, count the overlapping runs with the same job and machine as n_other_runs.

    first_overlap_us is only meaningful when n_other_runs is positive.
    """
    start = col("start_us")
    is_start = col("is_start")
    endpoints = runs.select(
        "*",
        explode_records(
            make_struct(at_us=start, is_start=True),
            make_struct(at_us=col("end_us"), is_start=False),
        ),
    )
    running_counts = with_window_columns(
        endpoints,
        groups,
        ["at_us", "is_start"],
        n_started=running_count(is_start),
        n_ended=running_count(~is_start),
        next_start_us=next_non_null(when(is_start, start)),
    )
    # Count the runs that started before this one ended, minus those that had ended by the time it started.
    overlap_count = F.sum(when(is_start, -col("n_ended")).otherwise(col("n_started")))
    overlaps_at_start = col("n_started") - col("n_ended") > 1
    first_overlap = min_if(
        when(overlaps_at_start, start).otherwise(col("next_start_us")), is_start
    )
    return (
        running_counts.filter(col("has_constraint") == 1)
        .groupBy(*TASK_KEY_COLUMNS, "machine_id", "start_us", "end_us")
        .agg(
            (overlap_count - 1).alias("n_other_runs"),
            first_overlap.alias("first_overlap_us"),
        )
    )
