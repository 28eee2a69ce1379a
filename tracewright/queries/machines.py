"""Queries for machine capacity, downtime and load."""

from pyspark.sql import DataFrame, SparkSession

from tracewright.plans import (
    capacity,
    consolidation,
    downtime,
    incidents,
    inventory,
    load,
)
from tracewright.sources.logs import (
    MACHINE_EVENTS,
    MACHINE_META,
    TASK_EVENTS,
    TASK_USAGE,
)
from tracewright.sources.readers import read_log, read_logs


def cpu_capacity_histogram(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    """Count machines per CPU capacity bucket."""
    return capacity.cpu_capacity_histogram(
        read_log(spark, folder, MACHINE_EVENTS), **parameters
    )


def fleet_capacity_timeline(
    spark: SparkSession, folder: str, **parameters
) -> DataFrame:
    """Return hourly snapshots of the online machine count, CPU and memory capacity."""
    return capacity.fleet_capacity_timeline(
        read_log(spark, folder, MACHINE_EVENTS), **parameters
    )


def machine_downtime(spark: SparkSession, folder: str) -> DataFrame:
    """Return each completed outage with its lost CPU time."""
    return downtime.machine_downtime(read_log(spark, folder, MACHINE_EVENTS))


def capacity_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of compute capacity lost to outages."""
    return downtime.capacity_loss(read_log(spark, folder, MACHINE_EVENTS))


def capacity_loss_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate downtime and lost CPU time by day."""
    return downtime.capacity_loss_by_day(read_log(spark, folder, MACHINE_EVENTS))


def machine_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each machine's uptime, mean time between failures (MTBF) and mean time to repair (MTTR)."""
    return downtime.machine_availability(read_log(spark, folder, MACHINE_EVENTS))


def platform_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate availability and failures by hardware platform."""
    return downtime.platform_reliability(read_log(spark, folder, MACHINE_EVENTS))


def outage_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report the tasks, jobs and runtime affected by each machine removal."""
    return downtime.outage_impact(
        *read_logs(spark, folder, MACHINE_EVENTS, TASK_EVENTS)
    )


def shared_outage_groups(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    """Find groups of machines with repeated simultaneous outages."""
    return downtime.shared_outage_groups(
        read_log(spark, folder, MACHINE_EVENTS), **parameters
    )


def machine_size_density(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    """Compute density histograms of core count and memory size from the status records."""
    return inventory.machine_size_density(
        read_log(spark, folder, MACHINE_META), **parameters
    )


def failure_domain_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up machines, cores and memory by rack, by zone and overall."""
    return inventory.failure_domain_capacity(read_log(spark, folder, MACHINE_META))


def machine_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each machine's status records into time intervals."""
    return inventory.machine_status_history(read_log(spark, folder, MACHINE_META))


def events_per_usage_window(
    spark: SparkSession, folder: str, **parameters
) -> DataFrame:
    """Return the event count, eviction count and peak load per machine and usage window."""
    return load.events_per_usage_window(
        *read_logs(spark, folder, TASK_USAGE, TASK_EVENTS), **parameters
    )


def usage_by_event_count(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    """Compare peak load with the event count in the same window."""
    return load.usage_by_event_count(
        *read_logs(spark, folder, TASK_USAGE, TASK_EVENTS), **parameters
    )


def usage_by_eviction_count(spark: SparkSession, folder: str) -> DataFrame:
    """Compare peak load across windows with zero, one or multiple evictions."""
    return load.usage_by_eviction_count(
        *read_logs(spark, folder, TASK_USAGE, TASK_EVENTS)
    )


def eviction_load_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute correlation coefficients between evictions and peak CPU or memory usage."""
    return load.eviction_load_correlation(
        *read_logs(spark, folder, TASK_USAGE, TASK_EVENTS)
    )


def machine_overcommit(spark: SparkSession, folder: str) -> DataFrame:
    """Measure by how much and for how long running tasks' requests exceeded each machine's capacity."""
    return load.machine_overcommit(
        *read_logs(spark, folder, TASK_EVENTS, MACHINE_EVENTS)
    )


def machine_utilization_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each machine's hourly CPU and memory usage relative to its capacity."""
    return load.machine_utilization_hourly(
        *read_logs(spark, folder, TASK_USAGE, MACHINE_EVENTS)
    )


def machine_load_peaks(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    """Find periods of high CPU load and the evictions during them."""
    return load.machine_load_peaks(
        *read_logs(spark, folder, TASK_USAGE, MACHINE_EVENTS, TASK_EVENTS), **parameters
    )


def eviction_rate_by_load(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the eviction rate by peak machine load."""
    return load.eviction_rate_by_load(
        *read_logs(spark, folder, TASK_USAGE, MACHINE_EVENTS, TASK_EVENTS)
    )


def machine_excess_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Compare failures on each machine with those of the same jobs on other machines."""
    return incidents.machine_excess_failures(read_log(spark, folder, TASK_EVENTS))


def consolidation_plan(spark: SparkSession, folder: str, **parameters) -> DataFrame:
    """Bin-pack the running tasks onto the online machines at each hour boundary."""
    return consolidation.consolidation_plan(
        *read_logs(spark, folder, TASK_EVENTS, MACHINE_EVENTS), **parameters
    )
