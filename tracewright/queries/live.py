"""Streaming queries that run until all available data in the trace folder has been processed."""

from pyspark.sql import DataFrame, SparkSession

from tracewright.sources.logs import MACHINE_EVENTS, TASK_EVENTS, TASK_USAGE
from tracewright.sources.readers import read_log, stream_archived_lines, stream_log
from tracewright.sources.scratch import scratch_folder
from tracewright.streaming.ingest import ShardIngest
from tracewright.streaming.machines import (
    EvictionContext,
    InterruptionBursts,
    MachineOutages,
    OverloadAlerts,
)
from tracewright.streaming.tasks import EvictionRates, TaskStateTracker


def stream_shard_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the shards of all logs as they arrive and return valid and invalid line counts per file."""
    return ShardIngest(spark, scratch_folder(spark)).catch_up(
        stream_archived_lines(spark, folder)
    )


def stream_eviction_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly task eviction rates per scheduling class from the event stream."""
    return EvictionRates(spark, scratch_folder(spark)).catch_up(
        stream_log(spark, folder, TASK_EVENTS)
    )


def stream_task_state(spark: SparkSession, folder: str) -> DataFrame:
    """Track each task's current state and machine from the event stream."""
    return TaskStateTracker(spark, scratch_folder(spark)).catch_up(
        stream_log(spark, folder, TASK_EVENTS)
    )


def stream_machine_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Detect machine outages, including ongoing ones, from the event stream."""
    return MachineOutages(spark, scratch_folder(spark)).catch_up(
        stream_log(spark, folder, MACHINE_EVENTS)
    )


def stream_interruption_bursts(
    spark: SparkSession, folder: str, **parameters
) -> DataFrame:
    """Detect bursts of evicted, failed, killed and lost tasks per machine from the event stream."""
    job = InterruptionBursts(spark, scratch_folder(spark), **parameters)
    return job.catch_up(stream_log(spark, folder, TASK_EVENTS))


def stream_eviction_context(spark: SparkSession, folder: str) -> DataFrame:
    """Join evictions with the usage stream to report the machine's running tasks and load."""
    streams = stream_log(spark, folder, TASK_EVENTS), stream_log(
        spark, folder, TASK_USAGE
    )
    return EvictionContext(spark, scratch_folder(spark)).catch_up(*streams)


def stream_overload_alerts(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    """Detect 15-minute sliding windows in which a machine's CPU utilization exceeded 50 percent."""
    job = OverloadAlerts(
        spark,
        scratch_folder(spark),
        read_log(spark, folder, MACHINE_EVENTS),
        **parameters
    )
    return job.catch_up(stream_log(spark, folder, TASK_USAGE))
