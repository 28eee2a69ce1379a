"""Resource accounting: cluster CPU and memory time by consumer, and how much of it was wasted."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, row_number, try_divide

from tracewright.functions.aggregates import earliest_value
from tracewright.functions.events import is_event
from tracewright.functions.time import period_index
from tracewright.operators.frames import union_by_name, with_shares
from tracewright.operators.groups import groups_of
from tracewright.operators.ordered import next_non_null, with_window_columns
from tracewright.plans.lifecycle import aggregate_by_task_timestamp
from tracewright.plans.usage import resource_seconds, deduplicate_usage_windows
from tracewright.trace import DAY_US, TERMINAL_EVENTS, TASK_KEY_COLUMNS


def wasted_cpu_by_outcome(task_usage: DataFrame, task_events: DataFrame) -> DataFrame:
    """Aggregate CPU time by task attempt outcome; end_type is null if no terminal event followed."""
    task_groups = groups_of([task_usage, task_events], *TASK_KEY_COLUMNS)
    usage_windows = deduplicate_usage_windows(
        task_groups.gather(task_usage), "mean_cpu"
    ).withColumn("ts_us", col("start_us"))
    terminal_events = aggregate_by_task_timestamp(
        task_events.filter(is_event(*TERMINAL_EVENTS)),
        task_groups,
        end_type=F.max("event_type"),
    )

    # A terminal event exactly at the start of a usage window belongs to the previous attempt, so it sorts first.
    is_usage_window = col("start_us").isNotNull()
    combined = union_by_name(usage_windows.drop("machine_id"), terminal_events)
    outcomes = (
        with_window_columns(
            combined,
            task_groups,
            ["ts_us", is_usage_window],
            end_type=next_non_null("end_type"),
        )
        .filter(is_usage_window)
        .groupBy("end_type")
        .agg(
            count("*").alias("n_windows"),
            count_distinct(*TASK_KEY_COLUMNS).alias("n_tasks"),
            resource_seconds("mean_cpu").alias("cpu_seconds"),
        )
    )
    return with_shares(outcomes, share="cpu_seconds")


def user_resource_share(task_usage: DataFrame, job_events: DataFrame) -> DataFrame:
    """Return each user's CPU and memory time and share of the total, attributing jobs to their first logged user."""
    job_usage = (
        deduplicate_usage_windows(task_usage, "mean_cpu", "assigned_mem")
        .groupBy("job_id")
        .agg(
            resource_seconds("mean_cpu").alias("cpu_seconds"),
            resource_seconds("assigned_mem").alias("mem_seconds"),
        )
    )
    job_owners = job_events.groupBy("job_id").agg(
        earliest_value("user_name").alias("user_name")
    )
    user_usage = (
        job_usage.join(job_owners, "job_id", "left")
        .groupBy("user_name")
        .agg(
            count("*").alias("n_jobs"),
            F.sum("cpu_seconds").alias("cpu_seconds"),
            F.sum("mem_seconds").alias("mem_seconds"),
        )
    )
    return with_shares(user_usage, cpu_share="cpu_seconds", mem_share="mem_seconds")


def top_jobs_by_day(task_usage: DataFrame, n_jobs: int = 10) -> DataFrame:
    """Return the top `n_jobs` jobs by CPU time for each day, with their share of the daily total."""
    daily_job_usage = (
        deduplicate_usage_windows(task_usage, "mean_cpu")
        .groupBy(period_index("start_us", DAY_US).alias("day"), "job_id")
        .agg(resource_seconds("mean_cpu").alias("cpu_seconds"))
    )
    # Spark applies the limit in every task before the shuffle, so no single task receives all of a day's jobs.
    rank_window = Window.partitionBy("day").orderBy(
        F.round("cpu_seconds", 6).desc(), "job_id"
    )
    top_jobs = daily_job_usage.withColumn(
        "place", row_number().over(rank_window)
    ).filter(col("place") <= n_jobs)
    daily_totals = daily_job_usage.groupBy("day").agg(
        F.sum("cpu_seconds").alias("total")
    )
    return top_jobs.join(daily_totals, "day").select(
        "day",
        "place",
        "job_id",
        "cpu_seconds",
        try_divide("cpu_seconds", "total").alias("day_share"),
    )
