"""Machine downtime, capacity loss and correlated outages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tracewright.functions.aggregates import (
    earliest_value,
    latest_value,
    min_if,
    sum_if,
)
from tracewright.functions.events import is_event
from tracewright.functions.statistics import percent
from tracewright.functions.time import before_trace_end, during_trace, period_index
from tracewright.operators.frames import make_struct
from tracewright.operators.groups import groups_of
from tracewright.operators.intervals import (
    intervals_to_deltas,
    running_totals_at,
    split_by_period,
    with_presence_deltas,
)
from tracewright.operators.ordered import (
    next_non_null,
    with_window_columns,
    previous_non_null,
)
from tracewright.operators.overlap import overlap_groups
from tracewright.plans.capacity import get_trace_horizon
from tracewright.plans.lifecycle import build_runs
from tracewright.trace import ADD, DAY_US, MINUTE_US, REMOVE, UPDATE


def machine_downtime(machine_events: DataFrame) -> DataFrame:
    """Return one row per reconnection, with the time since the previous ADD or REMOVE and the CPU time lost.

    The loss is computed from the machine's capacity at reconnection. Consecutive ADD events also count,
    since the REMOVE may not have been logged; `after_remove` distinguishes the two cases.
    Machines that never reconnect are excluded.
    """
    events = machine_events.filter(during_trace() & ~is_event(UPDATE))
    order_by = [
        "ts_us",
        bitwise_not("event_type"),
        col("cpu_capacity").isNull(),
        "cpu_capacity",
    ]
    with_previous_event = with_window_columns(
        events.select("machine_id", "ts_us", "event_type", "cpu_capacity"),
        groups_of(machine_events, "machine_id"),
        order_by,
        before=previous_non_null(struct("ts_us", "event_type")),
    )
    downtime = col("ts_us") - col("before.ts_us")
    return with_previous_event.filter(is_event(ADD) & col("before").isNotNull()).select(
        "machine_id",
        col("before.ts_us").alias("down_us"),
        col("ts_us").alias("up_us"),
        downtime.alias("downtime_us"),
        "cpu_capacity",
        (downtime * col("cpu_capacity")).alias("lost_cpu_us"),
        (col("before.event_type") == REMOVE).alias("after_remove"),
    )


def capacity_loss(machine_events: DataFrame) -> DataFrame:
    """Return a single row with the percentage of CPU capacity lost to outages that ended in a reconnection.

    pct_lost divides all losses by the available CPU time, counting a resized machine once per distinct capacity.
    pct_of_fleet is stricter: it counts only losses after a logged REMOVE and uses each machine's initial
    capacity in the denominator.
    """
    capacities = (
        machine_events.filter(before_trace_end())
        .groupBy("machine_id", "cpu_capacity")
        .agg(F.min("ts_us").alias("ts_us"), F.max("ts_us").alias("last_us"))
    )
    per_machine = capacities.groupBy("machine_id").agg(
        F.max("last_us").alias("last_us"),
        F.sum("cpu_capacity").alias("all_sizes"),
        earliest_value("cpu_capacity").alias("first_size"),
    )
    fleet_totals = per_machine.agg(
        F.max("last_us").alias("horizon_us"),
        F.sum("all_sizes").alias("total_cpu"),
        F.sum("first_size").alias("fleet_cpu"),
    )
    losses = machine_downtime(machine_events).agg(
        make_struct(
            total=sum_if("lost_cpu_us", lit(True)),
            after_remove=sum_if("lost_cpu_us", col("after_remove")),
        )
    )
    lost_cpu_us = col("losses.total")
    horizon_us = col("horizon_us")
    return fleet_totals.withColumn("losses", losses.scalar()).select(
        lost_cpu_us.alias("lost_cpu_us"),
        "horizon_us",
        "total_cpu",
        percent(lost_cpu_us, horizon_us * col("total_cpu") - lost_cpu_us).alias(
            "pct_lost"
        ),
        percent("losses.after_remove", horizon_us * col("fleet_cpu")).alias(
            "pct_of_fleet"
        ),
    )


def capacity_loss_by_day(machine_events: DataFrame) -> DataFrame:
    """Aggregate the losses from `machine_downtime` by day, splitting outages at day boundaries."""
    outages = machine_downtime(machine_events).withColumnsRenamed(
        {"down_us": "start_us", "up_us": "end_us"}
    )
    per_machine = (
        split_by_period(outages, DAY_US, "day")
        .groupBy("machine_id", "day")
        .agg(
            count("*").alias("n_outages"),
            F.sum("overlap_us").alias("downtime_us"),
            F.sum(col("overlap_us") * zeroifnull("cpu_capacity")).alias("lost_cpu_us"),
        )
    )
    return per_machine.groupBy("day").agg(
        F.sum("n_outages").alias("n_outages"),
        count("*").alias("n_machines"),
        F.sum("downtime_us").alias("downtime_us"),
        F.sum("lost_cpu_us").alias("lost_cpu_us"),
    )


def machine_outages(machine_events: DataFrame) -> DataFrame:
    """Return one row per outage, from its first REMOVE to the next ADD. up_us is null for ongoing outages."""
    is_outage_start = is_event(REMOVE) & ~col("previous_type").eqNullSafe(REMOVE)
    return (
        _add_remove_events(machine_events)
        .filter(is_outage_start)
        .select(
            "machine_id",
            col("ts_us").alias("down_us"),
            col("next_add_us").alias("up_us"),
        )
        .withColumn("downtime_us", col("up_us") - col("down_us"))
    )


def machine_availability(machine_events: DataFrame) -> DataFrame:
    """Compute per-machine uptime, availability, mean time between failures (MTBF) and mean time to repair (MTTR).

    A machine is observed from its first ADD to the last event in the log. An ongoing outage
    counts as downtime and as a failure, but is excluded from MTTR.
    """
    is_failure = is_event(REMOVE) & (col("previous_type") == ADD)
    per_machine = (
        _add_remove_events(machine_events)
        .withColumn("horizon_us", get_trace_horizon(machine_events).scalar())
        .groupBy("machine_id")
        .agg(
            (F.max("horizon_us") - min_if("ts_us", is_event(ADD))).alias("observed_us"),
            sum_if(
                coalesce("next_add_us", "horizon_us") - col("ts_us"), is_failure
            ).alias("downtime_us"),
            count_if(is_failure).alias("n_failures"),
            avg(when(is_failure, col("next_add_us") - col("ts_us"))).alias("mttr_us"),
        )
    )
    uptime = col("observed_us") - col("downtime_us")
    return per_machine.filter(col("observed_us").isNotNull()).select(
        "machine_id",
        uptime.alias("uptime_us"),
        "downtime_us",
        "n_failures",
        try_divide(uptime, "observed_us").alias("availability"),
        try_divide(uptime, "n_failures").alias("mtbf_us"),
        "mttr_us",
    )


def platform_reliability(machine_events: DataFrame) -> DataFrame:
    """Aggregate `machine_availability` by hardware platform to compare reliability across platforms.

    Each machine is assigned its latest logged platform. Machines with a null platform form a separate group.
    """
    platforms = machine_events.groupBy("machine_id").agg(
        latest_value("platform_id").alias("platform_id")
    )
    uptime = F.sum("uptime_us")
    downtime = F.sum("downtime_us")
    failures = F.sum("n_failures")
    return (
        machine_availability(machine_events)
        .withColumns(
            {name: col(name).cast("double") for name in ("uptime_us", "downtime_us")}
        )
        .join(platforms, "machine_id")
        .groupBy("platform_id")
        .agg(
            count("*").alias("n_machines"),
            count_if(col("n_failures") > 0).alias("n_failed_machines"),
            failures.alias("n_failures"),
            try_divide(uptime, uptime + downtime).alias("availability"),
            try_divide(uptime, failures).alias("mtbf_us"),
        )
    )


def outage_impact(machine_events: DataFrame, task_events: DataFrame) -> DataFrame:
    """Count the runs and jobs affected by each machine removal and sum their elapsed run time.

    A run is affected if it started before the removal and had not ended before it.
    """
    machine_groups = groups_of([machine_events, task_events], "machine_id")
    removals = machine_events.filter(before_trace_end() & is_event(REMOVE)).select(
        "machine_id", "ts_us"
    )
    runs = build_runs(task_events, "machine_id").filter(col("machine_id").isNotNull())
    run_intervals = (
        machine_groups.gather(
            machine_groups.keep(
                runs.select("machine_id", "job_id", "start_us", "end_us")
            )
        )
        .withColumn("began_us", col("start_us").cast("decimal(20, 0)"))
        .withColumns({bound: col(bound) + 1 for bound in ("start_us", "end_us")})
    )
    deltas = intervals_to_deltas(
        run_intervals,
        ["machine_id", "job_id"],
        n_tasks=lit(1),
        began_us=col("began_us"),
    )
    deltas = with_presence_deltas(
        deltas, machine_groups.subdivided("job_id"), "n_tasks", "n_jobs"
    )
    totals_at_removal = running_totals_at(
        machine_groups.gather(removals).distinct(),
        deltas,
        machine_groups,
        "n_tasks",
        "n_jobs",
        "began_us",
    )
    lost_run_us = col("ts_us").cast("decimal(20, 0)") * col("n_tasks") - col("began_us")
    return totals_at_removal.withColumn("lost_run_us", lost_run_us.cast("long")).drop(
        "began_us"
    )


def shared_outage_groups(
    machine_events: DataFrame, min_common_minutes: int = 2
) -> DataFrame:
    """Infer failure domains as connected components of machines that repeatedly went down in the same minute."""
    removals = machine_events.filter(during_trace() & is_event(REMOVE)).select(
        col("machine_id").alias("member"),
        period_index("ts_us", MINUTE_US).alias("item"),
    )
    return overlap_groups(removals, min_common_minutes).withColumnRenamed(
        "member", "machine_id"
    )


def _add_remove_events(machine_events: DataFrame) -> DataFrame:
    """Return deduplicated ADD and REMOVE events with previous_type and next_add_us. REMOVE sorts first on ties."""
    machine_groups = groups_of(machine_events, "machine_id")
    events = machine_events.filter(before_trace_end() & is_event(ADD, REMOVE))
    return with_window_columns(
        machine_groups.gather(
            events.select("machine_id", "ts_us", "event_type")
        ).distinct(),
        machine_groups,
        ["ts_us", is_event(ADD)],
        previous_type=previous_non_null("event_type"),
        next_add_us=next_non_null(when(is_event(ADD), col("ts_us"))),
    )
