"""Data quality audits of the logs and uncertainty estimates for the findings."""

from pyspark.sql import DataFrame, SparkSession

from tracewright.plans import audits, reconciliation, uncertainty
from tracewright.sources.logs import (
    JOB_EVENTS,
    MACHINE_EVENTS,
    MACHINE_META,
    TASK_EVENTS,
    TASK_USAGE,
)
from tracewright.sources.readers import read_log, read_logs


def trace_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check all logs for duplicate rows, unknown codes, invalid values and unknown IDs."""
    logs = read_logs(
        spark, folder, MACHINE_EVENTS, JOB_EVENTS, TASK_EVENTS, TASK_USAGE, MACHINE_META
    )
    return audits.trace_quality_audit(*logs)


def task_transition_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report task event transitions and whether each is valid in the task lifecycle."""
    return audits.task_transition_audit(read_log(spark, folder, TASK_EVENTS))


def reconcile_runs_with_usage(
    spark: SparkSession, folder: str, **parameters
) -> DataFrame:
    """Find intervals in which a task ran without usage records, or had usage records while not running."""
    return reconciliation.reconcile_runs_with_usage(
        *read_logs(spark, folder, TASK_EVENTS, TASK_USAGE), **parameters
    )


def finding_uncertainty(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the uncertainty of the main findings and identify the most influential job for each."""
    return uncertainty.finding_uncertainty(
        *read_logs(spark, folder, TASK_EVENTS, TASK_USAGE)
    )
