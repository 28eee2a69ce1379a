"""Job-level workload analysis: outcomes, size distribution and submission frequency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tracewright.functions.aggregates import earliest_value, max_if, min_if
from tracewright.functions.bits import highest_set_bit
from tracewright.functions.events import is_event
from tracewright.functions.time import before_trace_end, during_trace
from tracewright.operators.frames import with_shares
from tracewright.operators.groups import groups_of
from tracewright.operators.ordered import with_window_columns, previous_non_null
from tracewright.operators.ranks import cumulative_distribution, percentile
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


def job_summary(job_events: DataFrame, task_events: DataFrame) -> DataFrame:
    """Return one row per job in either log, with its owner, timing, outcome and task counts.

    The outcome is null for a job that was resubmitted or rescheduled after its last terminal event.
    """
    jobs = (
        job_events.filter(before_trace_end())
        .groupBy("job_id")
        .agg(
            earliest_value("user_name").alias("user_name"),
            min_if("ts_us", is_event(SUBMIT)).alias("submit_us"),
            min_if("ts_us", is_event(SCHEDULE)).alias("schedule_us"),
            max_if("ts_us", is_event(SUBMIT, SCHEDULE)).alias("last_start_us"),
            max_if(struct("ts_us", "event_type"), is_event(*TERMINAL_EVENTS)).alias(
                "ending"
            ),
        )
    )
    outcome_codes = {"n_finished": FINISH, "n_evicted": EVICT, "n_failed": FAIL}
    task_counts = (
        task_events.filter(before_trace_end())
        .groupBy(*TASK_KEY_COLUMNS)
        .agg(
            *(
                bool_or(is_event(code)).alias(name)
                for name, code in outcome_codes.items()
            )
        )
        .groupBy("job_id")
        .agg(
            count("*").alias("n_tasks"),
            *(count_if(name).alias(name) for name in outcome_codes),
        )
    )
    terminal_event = when(col("last_start_us") > col("ending.ts_us"), None).otherwise(
        col("ending")
    )
    return jobs.join(task_counts, "job_id", "full").select(
        "job_id",
        "user_name",
        "submit_us",
        "schedule_us",
        terminal_event["ts_us"].alias("end_us"),
        terminal_event["event_type"].alias("end_type"),
        (terminal_event["ts_us"] - col("schedule_us")).alias("runtime_us"),
        *(zeroifnull(name).alias(name) for name in ("n_tasks", *outcome_codes)),
    )


def job_size_distribution(task_events: DataFrame) -> DataFrame:
    """Aggregate jobs, tasks, machine spread and interruptions into power-of-two job size buckets."""
    job_sizes = (
        task_events.groupBy(*TASK_KEY_COLUMNS)
        .agg(bool_or(is_event(*INTERRUPTION_EVENTS)).alias("interrupted"))
        .groupBy("job_id")
        .agg(
            count("*").alias("n_tasks"), count_if("interrupted").alias("n_interrupted")
        )
    )
    machine_counts = task_events.groupBy("job_id").agg(
        count_distinct("machine_id").alias("n_machines")
    )
    bucket_start = F.pow(2, highest_set_bit("n_tasks")).cast("long")
    size_buckets = (
        job_sizes.join(machine_counts, "job_id")
        .groupBy(bucket_start.alias("size_from"))
        .agg(
            count("*").alias("n_jobs"),
            F.sum("n_tasks").alias("n_tasks"),
            avg("n_machines").alias("avg_machines"),
            F.sum("n_interrupted").alias("n_interrupted"),
        )
    )
    return with_shares(size_buckets, task_share="n_tasks").select(
        "size_from", "n_jobs", "n_tasks", "task_share", "avg_machines", "n_interrupted"
    )


def recurring_jobs(job_events: DataFrame, min_jobs: int = 3) -> DataFrame:
    """Return logical jobs submitted at least `min_jobs` times, with the median gap between submissions.

    `regular_share` is the fraction of gaps within 5 percent of that median: near 1 for jobs on a
    fixed schedule, low for jobs submitted manually.
    """
    name_col = "logical_job_name"
    submissions = (
        job_events.filter(during_trace() & is_event(SUBMIT) & col(name_col).isNotNull())
        .groupBy("job_id")
        .agg(F.min(struct("ts_us", name_col)).alias("first"))
        .select("job_id", "first.*")
    )
    groups = groups_of(job_events.filter(is_event(SUBMIT)), name_col)
    lagged = with_window_columns(
        groups.keep(submissions),
        groups,
        ["ts_us"],
        before_us=previous_non_null("ts_us"),
    )
    job_gaps = materialize(
        lagged.withColumn("gap_us", col("ts_us") - col("before_us")).drop("before_us")
    )
    gap_distribution = cumulative_distribution(
        groups.gather(job_gaps), groups, "gap_us"
    )
    median_gaps = gap_distribution.groupBy(name_col).agg(
        percentile(50).alias("median_gap_us")
    )

    is_regular = F.abs(col("gap_us") - col("median_gap_us")).cast(
        "decimal(20, 0)"
    ) * 20 <= col("median_gap_us")
    return (
        groups.lookup(job_gaps, median_gaps, "left")
        .groupBy(name_col)
        .agg(
            count("*").alias("n_jobs"),
            F.min("ts_us").alias("first_us"),
            F.max("ts_us").alias("last_us"),
            F.max("median_gap_us").alias("median_gap_us"),
            try_divide(count_if(is_regular), count("gap_us")).alias("regular_share"),
        )
        .filter(col("n_jobs") >= min_jobs)
    )
