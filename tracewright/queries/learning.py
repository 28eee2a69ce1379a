"""Queries that fit machine learning models to a trace."""

from pyspark.sql import DataFrame, SparkSession

from tracewright.models import anomalies, clusters, demand, prediction
from tracewright.sources.logs import JOB_EVENTS, MACHINE_EVENTS, TASK_EVENTS, TASK_USAGE
from tracewright.sources.readers import read_log, read_logs


def task_usage_clusters(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    """Cluster tasks into five workload types."""
    return clusters.task_usage_clusters(
        read_log(spark, folder, TASK_USAGE), **parameters
    )


def predict_task_eviction(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    """Predict the eviction probability of tasks in the last quarter of the trace."""
    return prediction.predict_task_eviction(
        read_log(spark, folder, TASK_EVENTS), **parameters
    )


def predict_task_usage(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    """Predict the CPU and memory usage of tasks in the last quarter of the trace."""
    return prediction.predict_task_usage(
        *read_logs(spark, folder, TASK_EVENTS, TASK_USAGE), **parameters
    )


def predict_job_runtime(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    """Predict the runtime of jobs in the last quarter of the trace."""
    return prediction.predict_job_runtime(
        read_log(spark, folder, JOB_EVENTS), **parameters
    )


def forecast_cluster_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the last day's hourly job counts and CPU usage with a day-ahead forecast."""
    return demand.forecast_cluster_demand(read_log(spark, folder, TASK_USAGE))


def machine_anomalies(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    """Detect machine-hours with anomalous load, disk or failure metrics."""
    return anomalies.machine_anomalies(
        *read_logs(spark, folder, TASK_USAGE, TASK_EVENTS, MACHINE_EVENTS), **parameters
    )
