"""Extract a small, self-contained sample from a large trace."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, count, left, lit, md5

from tracewright.operators.frames import union_by_name
from tracewright.operators.groups import groups_of
from tracewright.session import run_concurrently
from tracewright.sources.logs import (
    JOB_EVENTS,
    MACHINE_EVENTS,
    TASK_EVENTS,
    TASK_USAGE,
    LogSpec,
)
from tracewright.sources.readers import read_log, read_logs
from tracewright.sources.tables import LogTable

_JOB_LOGS = (JOB_EVENTS, TASK_EVENTS, TASK_USAGE)


def extract_subtrace(
    spark: SparkSession, trace_dir: str, output_dir: str, share: float = 0.1
) -> DataFrame:
    """Sample about `share` of the jobs and write all their rows and their machines' events to a trace folder.

    Jobs are sampled by the MD5 hash of their ID, so a larger sample is a superset of a smaller one. A rerun
    overwrites the output. Returns the row count and time range of each job or machine in each output log.
    """
    if output_dir.rstrip("/") == trace_dir.rstrip("/"):
        raise ValueError("the extract needs a folder of its own")
    job_hash = conv(left(md5(col("job_id").cast("string")), lit(8)), 16, 10).cast(
        "long"
    )

    def write_log(log: LogSpec, df: DataFrame) -> None:
        LogTable(spark, f"{output_dir}/{log.name}", log).replace(df)

    sampled_logs = {
        log: read_log(spark, trace_dir, log).filter(job_hash < share * 2**32)
        for log in _JOB_LOGS
    }
    run_concurrently(
        spark, [partial(write_log, log, df) for log, df in sampled_logs.items()]
    )
    machine_ids = union_by_name(
        *(
            log.select("machine_id")
            for log in read_logs(spark, output_dir, TASK_EVENTS, TASK_USAGE)
        )
    )
    events = read_log(spark, trace_dir, MACHINE_EVENTS)
    matched_events = groups_of(events, "machine_id").lookup(
        events, machine_ids.distinct(), "left_semi"
    )
    write_log(MACHINE_EVENTS, matched_events.select(events.columns))
    return union_by_name(
        *(
            _summarise_entities(read_log(spark, output_dir, log), log)
            for log in (*_JOB_LOGS, MACHINE_EVENTS)
        )
    )


def _summarise_entities(df: DataFrame, log: LogSpec) -> DataFrame:
    entity_id = col("job_id" if log in _JOB_LOGS else "machine_id").alias("entity_id")
    time_range = F.min(log.time_column).alias("first_us"), F.max(log.time_column).alias(
        "last_us"
    )
    return (
        df.groupBy(entity_id)
        .agg(count("*").alias("n_rows"), *time_range)
        .select(lit(log.name).alias("log_name"), "*")
    )
