"""Log ingestion and storage queries. The delivery is read from the trace folder's `shard_lines` archive table."""

from pyspark.sql import DataFrame, SparkSession

from tracewright.jobs import (
    deliveries,
    impact,
    ingest,
    report,
    subtrace,
    usage_series,
    usage_store,
)
from tracewright.sources.logs import (
    JOB_EVENTS,
    MACHINE_EVENTS,
    MACHINE_META,
    TASK_EVENTS,
    TASK_USAGE,
    LogSpec,
)
from tracewright.sources.readers import (
    read_archived_delivery,
    read_archived_lines,
    read_log,
)
from tracewright.sources.scratch import scratch_folder
from tracewright.sources.tables import LogTable, Table


def trace_report(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    """Run the ten standard analyses on the delivered CSV shards and save the result tables."""
    return report.run_report(
        spark,
        read_archived_delivery(spark, folder),
        scratch_folder(spark),
        **parameters,
    )


def ingest_machine_events(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the delivered machine events into a validated, typed table."""
    return _ingest(spark, folder, MACHINE_EVENTS)


def ingest_job_events(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the delivered job event shards into a validated, typed table."""
    return _ingest(spark, folder, JOB_EVENTS)


def ingest_task_events(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the delivered task event shards into a validated, typed table."""
    return _ingest(spark, folder, TASK_EVENTS)


def ingest_task_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the delivered task usage shards into a validated, typed table."""
    return _ingest(spark, folder, TASK_USAGE)


def ingest_machine_meta(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the delivered machine status records into a validated, typed table."""
    return _ingest(spark, folder, MACHINE_META)


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the delivery's invalid lines with their source location and rejection reason."""
    return ingest.quarantine_bad_lines(
        read_archived_lines(spark, folder), scratch_folder(spark)
    )


def shard_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List each expected shard of the delivery with its arrival status and size."""
    return deliveries.shard_inventory(read_archived_lines(spark, folder))


def merge_task_event_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the delivery into a copy of the task event log, deduplicating events."""
    output_dir = scratch_folder(spark)
    target = LogTable(spark, f"{output_dir}/{TASK_EVENTS.name}", TASK_EVENTS)
    target.replace(read_log(spark, folder, TASK_EVENTS))
    return deliveries.merge_delivery(
        target,
        read_archived_lines(spark, folder),
        Table(spark, f"{output_dir}/quarantine"),
    )


def upsert_machine_state(spark: SparkSession, folder: str) -> DataFrame:
    """Build each machine's current state and capacity from the log, then upsert changes from the delivery."""
    output_dir = scratch_folder(spark)
    state_table = deliveries.MachineStateTable(spark, f"{output_dir}/machine_state")
    state_table.apply_events(read_log(spark, folder, MACHINE_EVENTS))
    state_table.apply_delivery(
        read_archived_lines(spark, folder), Table(spark, f"{output_dir}/quarantine")
    )
    return state_table.read()


def store_usage_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Store the usage log partitioned by day, dropping exact duplicates, and return a daily summary."""
    return usage_store.store_usage_by_day(
        read_log(spark, folder, TASK_USAGE), scratch_folder(spark)
    )


def delivery_impact_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how the delivery would change the results of the ten standard analyses."""
    return impact.delivery_impact_report(
        spark, folder, read_archived_delivery(spark, folder), scratch_folder(spark)
    )


def task_usage_series(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    """Resample CPU and memory usage to five-minute intervals per task and machine, filling short gaps."""
    return usage_series.store_usage_series(
        read_log(spark, folder, TASK_USAGE), scratch_folder(spark), **parameters
    )


def extract_subtrace(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    """Extract a self-contained subtrace with 10 percent of the jobs and return its jobs and machines."""
    return subtrace.extract_subtrace(spark, folder, scratch_folder(spark), **parameters)


def _ingest(spark: SparkSession, folder: str, log: LogSpec) -> DataFrame:
    return ingest.ingest_lines(
        read_archived_lines(spark, folder), log, scratch_folder(spark)
    )
