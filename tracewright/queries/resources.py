"""Queries for task resource requests and usage."""

from pyspark.sql import DataFrame, SparkSession

from tracewright.plans import accounting, interference, requests, sketches, usage
from tracewright.sources.logs import JOB_EVENTS, TASK_EVENTS, TASK_USAGE
from tracewright.sources.readers import read_log, read_logs


def task_usage_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each task's mean and mean peak CPU and memory usage."""
    return usage.task_usage_profile(read_log(spark, folder, TASK_USAGE))


def cpu_memory_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation between CPU and memory usage."""
    return usage.cpu_memory_correlation(read_log(spark, folder, TASK_USAGE))


def cpu_memory_scatter(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    """Return a deterministic sample of tasks for scatter plots of CPU versus memory usage."""
    return usage.cpu_memory_scatter(read_log(spark, folder, TASK_USAGE), **parameters)


def cpu_memory_heatmap(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    """Bucket all tasks into a 2D histogram of CPU and memory usage."""
    return usage.cpu_memory_heatmap(read_log(spark, folder, TASK_USAGE), **parameters)


def usage_correlation_matrix(
    spark: SparkSession, folder: str, **parameters
) -> DataFrame:
    """Compute pairwise correlations between CPU, memory, cache, disk and instruction metrics."""
    return usage.usage_correlation_matrix(
        read_log(spark, folder, TASK_USAGE), **parameters
    )


def requested_vs_used(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each task's resource requests with its actual usage."""
    return requests.requested_vs_used(
        *read_logs(spark, folder, TASK_EVENTS, TASK_USAGE)
    )


def requested_vs_used_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the cluster's requested and used CPU and memory by hour."""
    return requests.requested_vs_used_hourly(
        *read_logs(spark, folder, TASK_EVENTS, TASK_USAGE)
    )


def request_usage_scatter(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    """Return a deterministic sample of tasks for scatter plots of requests versus usage."""
    return requests.request_usage_scatter(
        *read_logs(spark, folder, TASK_EVENTS, TASK_USAGE), **parameters
    )


def request_usage_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation between task resource requests and usage."""
    return requests.request_usage_correlation(
        *read_logs(spark, folder, TASK_EVENTS, TASK_USAGE)
    )


def usage_over_request(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often each job's usage exceeded the request in effect at the time."""
    return requests.usage_over_request(
        *read_logs(spark, folder, TASK_USAGE, TASK_EVENTS)
    )


def job_rightsizing(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    """Recommend resource requests for each job based on its actual usage."""
    return requests.job_rightsizing(
        *read_logs(spark, folder, TASK_USAGE, TASK_EVENTS), **parameters
    )


def wasted_cpu_by_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate CPU time by task attempt outcome."""
    return accounting.wasted_cpu_by_outcome(
        *read_logs(spark, folder, TASK_USAGE, TASK_EVENTS)
    )


def user_resource_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's CPU and memory time and share of the total."""
    return accounting.user_resource_share(
        *read_logs(spark, folder, TASK_USAGE, JOB_EVENTS)
    )


def top_jobs_by_day(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    """Return the top ten jobs by CPU time for each day."""
    return accounting.top_jobs_by_day(read_log(spark, folder, TASK_USAGE), **parameters)


def cpi_by_colocation(spark: SparkSession, folder: str) -> DataFrame:
    """Measure task slowdown in cycles per instruction (CPI) by the number of colocated tasks."""
    return interference.cpi_by_colocation(read_log(spark, folder, TASK_USAGE))


def machine_slowdown_factors(
    spark: SparkSession, folder: str, **parameters
) -> DataFrame:
    """Estimate machine slowdown factors, controlling for job mix."""
    return interference.machine_slowdown_factors(
        read_log(spark, folder, TASK_USAGE), **parameters
    )


def approx_usage_quantiles(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    """Compute approximate median and tail quantiles of usage, per day and overall."""
    return sketches.approx_usage_quantiles(
        read_log(spark, folder, TASK_USAGE), **parameters
    )


def approx_active_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate distinct counts of active tasks, jobs and machines by day."""
    return sketches.approx_active_entities(read_log(spark, folder, TASK_USAGE))


def approx_heavy_hitters(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    """Find jobs and machines that account for a large share of the usage records."""
    return sketches.approx_heavy_hitters(
        read_log(spark, folder, TASK_USAGE), **parameters
    )
