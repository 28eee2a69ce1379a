"""Machine load and utilization, and their relationship to evictions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    last,
    least,
    lit,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from tracewright.functions.aggregates import latest_value, sum_if
from tracewright.functions.events import is_event
from tracewright.functions.statistics import TOLERANCE, pearson
from tracewright.functions.time import period_index
from tracewright.operators.charts import mean_by
from tracewright.operators.frames import union_by_name
from tracewright.operators.groups import Groups, groups_of
from tracewright.operators.intervals import (
    count_points_inside,
    intervals_to_deltas,
    prefilter_by_points,
    split_by_period,
)
from tracewright.operators.ordered import (
    next_non_null,
    with_window_columns,
    running_sum,
)
from tracewright.plans.capacity import max_cpu_capacity, get_trace_horizon
from tracewright.plans.lifecycle import build_runs
from tracewright.plans.usage import deduplicate_usage_windows
from tracewright.sources.scratch import materialize
from tracewright.trace import EVICT, HOUR_US, SLOT_US, TASK_KEY_COLUMNS

_PEAK_COLUMNS = ("avg_max_cpu", "avg_max_mem")


def events_per_usage_window(
    task_usage: DataFrame, task_events: DataFrame, keep_quiet: bool = False
) -> DataFrame:
    """Return each machine usage window's peak load and the number of events and evictions strictly inside it.

    Events from any task on the machine are counted. Results are sorted by descending n_pairs, the event count
    times the window's usage row count. Windows with no events are dropped unless `keep_quiet` is True.
    """
    # Materialize because a global sort reads its input twice, first to sample the range partition boundaries.
    usage_windows = materialize(_window_activity(task_usage, task_events, keep_quiet))
    return usage_windows.orderBy(desc("n_pairs"), "machine_id", "start_us", "end_us")


def usage_by_event_count(
    task_usage: DataFrame,
    task_events: DataFrame,
    by: str = "n_pairs",
    machines: Groups | None = None,
) -> DataFrame:
    """Average the peak load of machine usage windows, grouped by a count column of `events_per_usage_window`.

    Windows with no events are excluded. `by` is n_pairs (the number of usage row and event pairs), n_events
    or n_evictions. Pass `machines` to reuse a precomputed `measure_machine_groups` result for these logs
    or a superset of them.
    """
    if by not in ("n_pairs", "n_events", "n_evictions"):
        raise ValueError(f"windows have no count named {by}")
    usage_windows = _window_activity(
        task_usage, task_events, keep_quiet=False, machines=machines
    )
    return mean_by(
        usage_windows.withColumnRenamed(by, "event_count"),
        "event_count",
        _PEAK_COLUMNS,
        count="n_windows",
    )


def usage_by_eviction_count(task_usage: DataFrame, task_events: DataFrame) -> DataFrame:
    """Average the peak load of machine usage windows by eviction count, including windows with no evictions."""
    usage_windows = _window_activity(
        task_usage, task_events.filter(is_event(EVICT)), keep_quiet=True
    )
    return mean_by(usage_windows, "n_evictions", _PEAK_COLUMNS, count="n_windows")


def eviction_load_correlation(
    task_usage: DataFrame, task_events: DataFrame
) -> DataFrame:
    """Return a single row with the Pearson correlations of evictions per usage window with peak CPU and memory.

    Windows with no evictions are included to provide a baseline.
    """
    return _window_activity(
        task_usage, task_events.filter(is_event(EVICT)), keep_quiet=True
    ).agg(
        count("*").alias("n_windows"),
        count_if(col("n_evictions") > 0).alias("n_with_eviction"),
        pearson("n_evictions", "avg_max_cpu").alias("corr_cpu"),
        pearson("n_evictions", "avg_max_mem").alias("corr_mem"),
    )


def machine_overcommit(task_events: DataFrame, machine_events: DataFrame) -> DataFrame:
    """Compute each machine's peak concurrent tasks and resource requests, and how long its CPU was overcommitted.

    A run reserves the resources requested at scheduling until it ends, or until the last event in the log.
    """
    machine_groups = groups_of(task_events, "machine_id")
    runs = machine_groups.keep(
        build_runs(task_events, "machine_id", "cpu_request", "mem_request")
        .filter(col("machine_id").isNotNull())
        .withColumn(
            "end_us", coalesce("end_us", get_trace_horizon(task_events).scalar())
        )
        .select("machine_id", "start_us", "end_us", "cpu_request", "mem_request")
    )
    metrics = {"tasks": lit(1)} | {
        name: zeroifnull(name) for name in ("cpu_request", "mem_request")
    }
    running_totals = with_window_columns(
        intervals_to_deltas(machine_groups.gather(runs), ["machine_id"], **metrics),
        machine_groups,
        ["at_us"],
        until_us=next_non_null("at_us"),
        **{name: running_sum(name) for name in metrics},
    )
    # When several deltas share a timestamp, only the final running total has a nonzero duration.
    duration = col("until_us") - col("at_us")
    allocation_intervals = machine_groups.lookup(
        running_totals.filter(duration > 0), max_cpu_capacity(machine_events), "left"
    )
    is_overcommitted = col("cpu_request") - col("cpu_capacity") > TOLERANCE
    return allocation_intervals.groupBy("machine_id").agg(
        *(F.max(name).alias(f"peak_{name}") for name in metrics),
        F.max("cpu_capacity").alias("cpu_capacity"),
        when(
            F.max("cpu_capacity").isNotNull(), sum_if(duration, is_overcommitted)
        ).alias("over_us"),
    )


def machine_utilization_hourly(
    task_usage: DataFrame, machine_events: DataFrame
) -> DataFrame:
    """Compute hourly time-weighted CPU and memory usage per machine, and utilization of its end-of-hour CPU capacity."""
    machine_groups = groups_of(task_usage, "machine_id")
    usage_windows = deduplicate_usage_windows(
        machine_groups.gather(task_usage), "mean_cpu", "assigned_mem"
    )
    usage_columns = {"cpu_used": "mean_cpu", "mem_used": "assigned_mem"}
    hourly_usage = (
        split_by_period(usage_windows, HOUR_US, "hour")
        .groupBy("machine_id", "hour")
        .agg(
            count_distinct(*TASK_KEY_COLUMNS).alias("n_tasks"),
            *(
                (F.sum(col(source_column) * col("overlap_us")) / HOUR_US).alias(name)
                for name, source_column in usage_columns.items()
            ),
        )
    )
    capacity_updates = (
        machine_groups.gather(machine_events)
        .groupBy("machine_id", period_index("ts_us", HOUR_US).alias("hour"))
        .agg(latest_value("cpu_capacity").alias("cpu_capacity"))
    )
    # Each window partition has at most two rows per trace hour. The capacity update sorts first (null n_tasks).
    machine_window = Window.partitionBy("machine_id").orderBy("hour", "n_tasks")
    return (
        union_by_name(hourly_usage, capacity_updates)
        .withColumn(
            "cpu_capacity", last("cpu_capacity", ignorenulls=True).over(machine_window)
        )
        .filter(col("n_tasks").isNotNull())
        .withColumn("cpu_utilization", try_divide("cpu_used", "cpu_capacity"))
    )


def machine_load_peaks(
    task_usage: DataFrame,
    machine_events: DataFrame,
    task_events: DataFrame,
    threshold: float = 0.8,
) -> DataFrame:
    """Find episodes of consecutive five-minute slots with load above `threshold` and count their evictions."""
    high_load_slots = _slot_loads(task_usage, machine_events, task_events).filter(
        col("load") - threshold > TOLERANCE
    )
    # Gaps and islands: slot minus row number is constant across consecutive slots.
    # Each window partition has at most one row per slot of the trace.
    episode_id = col("slot") - row_number().over(
        Window.partitionBy("machine_id").orderBy("slot")
    )
    return (
        high_load_slots.withColumn("episode", episode_id)
        .groupBy("machine_id", "episode")
        .agg(
            (F.min("slot") * SLOT_US).alias("start_us"),
            ((F.max("slot") + 1) * SLOT_US).alias("end_us"),
            F.max("load").alias("peak_load"),
            F.sum("n_evictions").alias("n_evictions"),
        )
        .drop("episode")
    )


def eviction_rate_by_load(
    task_usage: DataFrame, machine_events: DataFrame, task_events: DataFrame
) -> DataFrame:
    """Compute the fraction of machine slots with an eviction per 10% load band. Band 10 covers loads of 100% or more."""
    load_band = least(floor(10 * col("load") + TOLERANCE), lit(10)).cast("int")
    return (
        _slot_loads(task_usage, machine_events, task_events)
        .groupBy(load_band.alias("band"))
        .agg(
            count("*").alias("n_slots"),
            count_if(col("n_evictions") > 0).alias("n_with_eviction"),
        )
        .withColumn("probability", col("n_with_eviction") / col("n_slots"))
    )


def measure_machine_groups(task_usage: DataFrame, task_events: DataFrame) -> Groups:
    """Measure the row distribution of both logs by machine_id. Requires a scan of each log."""
    return groups_of(
        [task_usage, task_events.filter(col("machine_id").isNotNull())], "machine_id"
    )


def _window_activity(
    task_usage: DataFrame,
    task_events: DataFrame,
    keep_quiet: bool,
    machines: Groups | None = None,
) -> DataFrame:
    events = task_events.filter(col("machine_id").isNotNull())
    machines = machines or measure_machine_groups(task_usage, task_events)
    usage = task_usage.select("machine_id", "start_us", "end_us", "max_cpu", "max_mem")
    if not keep_quiet:
        usage = prefilter_by_points(usage, events, machines, SLOT_US)
    # Few rows share a usage window, so one shuffle by machine moves less data than pre-aggregating and shuffling twice.
    usage_windows = (
        machines.gather(usage)
        .groupBy("machine_id", "start_us", "end_us")
        .agg(
            count("*").alias("n_rows"),
            avg("max_cpu").alias("avg_max_cpu"),
            avg("max_mem").alias("avg_max_mem"),
        )
    )
    count_conditions = {"n_events": lit(True), "n_evictions": is_event(EVICT)}
    with_event_counts = count_points_inside(
        usage_windows, machines.gather(events), machines, keep_quiet, **count_conditions
    )
    n_pairs = (col("n_rows") * col("n_events")).alias("n_pairs")
    return with_event_counts.select(
        "machine_id",
        "start_us",
        "end_us",
        n_pairs,
        *_PEAK_COLUMNS,
        "n_events",
        "n_evictions",
    )


def _slot_loads(
    task_usage: DataFrame, machine_events: DataFrame, task_events: DataFrame
) -> DataFrame:
    """Return (machine_id, slot, load, n_evictions), where load is the sum of per-task peak CPU divided by capacity."""
    evictions = task_events.filter(is_event(EVICT) & col("machine_id").isNotNull())
    machine_groups = groups_of([task_usage, evictions], "machine_id")
    task_peaks = (
        machine_groups.gather(task_usage.filter(col("max_cpu").isNotNull()))
        .groupBy(
            "machine_id",
            period_index("start_us", SLOT_US).alias("slot"),
            *TASK_KEY_COLUMNS,
        )
        .agg(F.max("max_cpu").alias("peak"))
    )
    distinct_evictions = machine_groups.gather(
        evictions.select("machine_id", *TASK_KEY_COLUMNS, "ts_us")
    ).distinct()
    return (
        union_by_name(
            task_peaks,
            distinct_evictions.withColumn("slot", period_index("ts_us", SLOT_US)),
        )
        .groupBy("machine_id", "slot")
        .agg(F.sum("peak").alias("peak"), count("ts_us").alias("n_evictions"))
        .join(
            max_cpu_capacity(machine_events).filter(col("cpu_capacity") > 0),
            "machine_id",
        )
        .filter(col("peak").isNotNull())
        .select(
            "machine_id",
            "slot",
            try_divide("peak", "cpu_capacity").alias("load"),
            "n_evictions",
        )
    )
