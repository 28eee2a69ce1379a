"""Queries for job and task scheduling, eviction and placement."""

from pyspark.sql import DataFrame, SparkSession

from tracewright.plans import (
    evictions,
    lifecycle,
    placement,
    preemption,
    scheduling,
    workload,
)
from tracewright.sources.logs import JOB_EVENTS, MACHINE_EVENTS, TASK_EVENTS, TASK_USAGE
from tracewright.sources.readers import read_log, read_logs


def scheduling_class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count jobs, tasks and their events per scheduling class."""
    return scheduling.scheduling_class_distribution(
        *read_logs(spark, folder, JOB_EVENTS, TASK_EVENTS)
    )


def scheduling_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the delay from submission to scheduling, per priority."""
    return scheduling.scheduling_delay(read_log(spark, folder, TASK_EVENTS))


def task_queue_timeline(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    """Count pending and running tasks at five-minute intervals."""
    return scheduling.task_queue_timeline(
        read_log(spark, folder, TASK_EVENTS), **parameters
    )


def task_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per task attempt."""
    return lifecycle.task_runs(read_log(spark, folder, TASK_EVENTS))


def task_interruption_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many tasks were interrupted at least once and how many finished cleanly."""
    return lifecycle.task_interruption_rate(read_log(spark, folder, TASK_EVENTS))


def crash_loops(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    """Find tasks that fail repeatedly."""
    return lifecycle.crash_loops(read_log(spark, folder, TASK_EVENTS), **parameters)


def straggler_tasks(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    """Find tasks that ran much longer than the other tasks in their job."""
    return lifecycle.straggler_tasks(read_log(spark, folder, TASK_EVENTS), **parameters)


def eviction_rate_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Compute job and task eviction rates per scheduling class."""
    return evictions.eviction_rate_by_class(
        *read_logs(spark, folder, JOB_EVENTS, TASK_EVENTS)
    )


def eviction_rate_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate task evictions by priority and scheduling class, with subtotals."""
    return evictions.eviction_rate_by_priority(read_log(spark, folder, TASK_EVENTS))


def eviction_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Report how quickly evicted tasks are rescheduled and whether they finish."""
    return evictions.eviction_recovery(read_log(spark, folder, TASK_EVENTS))


def eviction_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the probability that a run lasts a given duration without eviction, per scheduling class."""
    return evictions.eviction_survival(read_log(spark, folder, TASK_EVENTS))


def eviction_causes(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    """Attribute each eviction to a machine removal, a preemption or neither."""
    return preemption.eviction_causes(
        *read_logs(spark, folder, TASK_EVENTS, MACHINE_EVENTS), **parameters
    )


def preemption_cascades(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    """Find chains in which a preempted task goes on to preempt another."""
    return preemption.preemption_cascades(
        read_log(spark, folder, TASK_EVENTS), **parameters
    )


def job_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per job with its owner, timing, outcome and task counts."""
    return workload.job_summary(*read_logs(spark, folder, JOB_EVENTS, TASK_EVENTS))


def job_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate jobs, tasks, machine spread and interruptions by job size."""
    return workload.job_size_distribution(read_log(spark, folder, TASK_EVENTS))


def recurring_jobs(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    """Find recurring logical jobs and measure the regularity of their submissions."""
    return workload.recurring_jobs(read_log(spark, folder, JOB_EVENTS), **parameters)


def job_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Return task and machine counts for each job."""
    return placement.job_spread(read_log(spark, folder, TASK_EVENTS))


def job_spread_preview(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    """Return task and machine counts for the twenty lowest job IDs."""
    return placement.job_spread_preview(
        read_log(spark, folder, TASK_EVENTS), **parameters
    )


def job_locality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of jobs that run on multiple machines."""
    return placement.job_locality(read_log(spark, folder, TASK_EVENTS))


def job_colocation(spark: SparkSession, folder: str) -> DataFrame:
    """Find jobs that run concurrently on the same machines and measure their overlap."""
    return placement.job_colocation(read_log(spark, folder, TASK_USAGE))


def placement_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs that violated an anti-affinity constraint by sharing a machine with a task of the same job."""
    return placement.placement_violations(read_log(spark, folder, TASK_EVENTS))


def job_cotenancy(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often each job shares a machine with other jobs, and the occupancy of its machines."""
    return placement.job_cotenancy(read_log(spark, folder, TASK_USAGE))


def priority_inversions(spark: SparkSession, folder: str) -> DataFrame:
    """Report the lower-priority tasks scheduled during each interval that a task spent pending."""
    return scheduling.priority_inversions(read_log(spark, folder, TASK_EVENTS))
