"""Comparison of task resource requests with actual usage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, try_divide

from tracewright.functions.aggregates import max_if, min_if
from tracewright.operators.charts import scatter_points
from tracewright.operators.correlation import pair_correlations
from tracewright.operators.frames import explode_records, make_struct, union_by_name
from tracewright.operators.groups import groups_of
from tracewright.operators.intervals import split_by_period
from tracewright.operators.ordered import forward_fill, with_window_columns
from tracewright.operators.ranks import cumulative_distribution, reaches_percentile
from tracewright.plans.capacity import get_trace_horizon
from tracewright.plans.lifecycle import build_runs
from tracewright.plans.usage import (
    profile_pairs,
    task_usage_profile,
    deduplicate_usage_windows,
)
from tracewright.trace import HOUR_US, TASK_KEY_COLUMNS

REQUEST_COLUMNS = ("cpu_request", "mem_request")
REQUEST_USAGE_PAIRS = profile_pairs(
    ("cpu_request", "mean_cpu"),
    ("cpu_request", "max_cpu"),
    ("mem_request", "assigned_mem"),
    ("mem_request", "max_mem"),
)


def requested_vs_used(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Join each task's mean requests to its usage profile, ignoring events where either request is null."""
    requests = (
        task_events.filter(
            col("cpu_request").isNotNull() & col("mem_request").isNotNull()
        )
        .groupBy(*TASK_KEY_COLUMNS)
        .agg(*(avg(name).alias(f"avg_{name}") for name in REQUEST_COLUMNS))
    )
    return requests.join(task_usage_profile(task_usage), list(TASK_KEY_COLUMNS))


def requested_vs_used_hourly(
    task_events: DataFrame, task_usage: DataFrame
) -> DataFrame:
    """Return the cluster-wide CPU and memory requested and used by running tasks, per hour.

    The difference is the capacity that tighter requests or more overcommitment could free.
    A run reserves the resources it requested when scheduled until it ends, or until the log's last event.
    """
    runs = build_runs(task_events, *REQUEST_COLUMNS).withColumn(
        "end_us", coalesce("end_us", get_trace_horizon(task_events).scalar())
    )
    windows = deduplicate_usage_windows(task_usage, "mean_cpu", "assigned_mem")
    return (
        _hourly_means(runs, cpu_requested="cpu_request", mem_requested="mem_request")
        .join(
            _hourly_means(windows, cpu_used="mean_cpu", mem_used="assigned_mem"),
            "hour",
            "full",
        )
        .fillna(0.0)
        .select("hour", "cpu_requested", "cpu_used", "mem_requested", "mem_used")
        .withColumn("cpu_used_share", try_divide("cpu_used", "cpu_requested"))
        .withColumn("mem_used_share", try_divide("mem_used", "mem_requested"))
    )


def request_usage_scatter(
    task_events: DataFrame, task_usage: DataFrame, max_tasks: int = 1000
) -> DataFrame:
    """Return a deterministic sample of tasks for the four scatter plots of requested vs. used resources."""
    return scatter_points(
        requested_vs_used(task_events, task_usage),
        TASK_KEY_COLUMNS,
        REQUEST_USAGE_PAIRS,
        max_tasks,
    )


def request_usage_correlation(
    task_events: DataFrame, task_usage: DataFrame
) -> DataFrame:
    """Compute Pearson and Spearman correlations between per-task mean requests and mean usage."""
    task_means = requested_vs_used(task_events, task_usage)
    return pair_correlations(
        task_means, TASK_KEY_COLUMNS, REQUEST_USAGE_PAIRS
    ).withColumnRenamed("n", "n_tasks")


def usage_over_request(task_usage: DataFrame, task_events: DataFrame) -> DataFrame:
    """Count, per job, the usage rows that exceed the task's request as of the start of the usage window."""
    task_groups = groups_of([task_usage, task_events], *TASK_KEY_COLUMNS)
    requests = (
        task_groups.gather(task_events)
        .groupBy(*TASK_KEY_COLUMNS, "ts_us")
        .agg(*(F.min(name).alias(name) for name in REQUEST_COLUMNS))
        .withColumn("is_usage", lit(False))
    )
    usage = task_usage.select(
        *TASK_KEY_COLUMNS, col("start_us").alias("ts_us"), "mean_cpu", "max_mem"
    )
    timeline = union_by_name(
        requests, task_groups.gather(usage).withColumn("is_usage", lit(True))
    )
    filled = with_window_columns(
        timeline,
        task_groups,
        ["ts_us", "is_usage"],
        **{name: forward_fill(name) for name in REQUEST_COLUMNS},
    )

    cpu_request, mem_request = (col(name) for name in REQUEST_COLUMNS)
    return (
        filled.filter("is_usage")
        .groupBy("job_id")
        .agg(
            count("*").alias("n_rows"),
            count_if(cpu_request.isNull() | mem_request.isNull()).alias("n_unmatched"),
            count_if(col("mean_cpu") > cpu_request).alias("n_cpu_over"),
            count_if(col("max_mem") > mem_request).alias("n_mem_over"),
            max_if(try_divide("max_mem", mem_request), mem_request > 0).alias(
                "max_mem_ratio"
            ),
        )
    )


def job_rightsizing(
    task_usage: DataFrame,
    task_events: DataFrame,
    cpu_percentile: float = 95,
    mem_percentile: float = 99,
) -> DataFrame:
    """Suggest resource requests for each job from exact percentiles of its mean CPU and peak memory usage.

    The ratios divide each suggestion by the job's maximum request; below 1 means the job is overprovisioned.
    """
    job_groups = groups_of(task_usage, "job_id")
    is_cpu = col("is_cpu")
    unpivoted_usage = task_usage.select(
        "job_id",
        explode_records(
            make_struct(is_cpu=True, used=col("mean_cpu")),
            make_struct(is_cpu=False, used=col("max_mem")),
        ),
    )
    suggestions = (
        cumulative_distribution(
            unpivoted_usage, job_groups.subdivided("is_cpu"), "used"
        )
        .groupBy("job_id")
        .agg(
            min_if("value", is_cpu & reaches_percentile(cpu_percentile)).alias(
                "suggested_cpu"
            ),
            min_if("value", ~is_cpu & reaches_percentile(mem_percentile)).alias(
                "suggested_mem"
            ),
        )
    )
    max_requests = task_events.groupBy("job_id").agg(
        *(F.max(name).alias(name) for name in REQUEST_COLUMNS)
    )
    return suggestions.join(max_requests, "job_id", "left").select(
        "job_id",
        *REQUEST_COLUMNS,
        "suggested_cpu",
        "suggested_mem",
        try_divide("suggested_cpu", "cpu_request").alias("cpu_ratio"),
        try_divide("suggested_mem", "mem_request").alias("mem_ratio"),
    )


def _hourly_means(intervals: DataFrame, **rates: str) -> DataFrame:
    """Compute the hourly time-weighted sum of each rate over all intervals. `rates` maps output to input columns."""
    means = (
        (F.sum(col(rate) * col("overlap_us")) / HOUR_US).alias(name)
        for name, rate in rates.items()
    )
    return split_by_period(intervals, HOUR_US, "hour").groupBy("hour").agg(*means)
