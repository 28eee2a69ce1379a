"""Detect hours in which a machine's load, disk usage or failures deviate from its baseline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, lit, percentile_approx, sqrt, when

from tracewright.functions.events import is_event
from tracewright.functions.time import during_trace, period_index
from tracewright.operators.frames import make_struct, union_by_name
from tracewright.operators.groups import groups_of
from tracewright.operators.intervals import split_by_period
from tracewright.plans.incidents import machine_interruptions
from tracewright.plans.usage import deduplicate_usage_windows
from tracewright.sources.scratch import materialize
from tracewright.trace import HOUR_US, REMOVE

# Minimum standard deviation of each square-root-transformed signal. Rare events use 0.5, the value
# for a transformed Poisson count, so that a single isolated failure is not flagged as an anomaly.
_SIGNAL_MIN_STDDEVS = {
    "cpu_load": 0.03,
    "mem_load": 0.03,
    "disk_load": 0.03,
    "n_interruptions": 0.5,
    "n_removals": 0.5,
}

# Number of active hours at which a machine's own history and the fleet prior get equal weight.
_FLEET_PRIOR_HOURS = 24

# Z-score of the 90th percentile of a normal distribution.
_NORMAL_P90 = 1.2816
_PERCENTILES = {"median": 0.5, "upper": 0.9}


def machine_anomalies(
    task_usage: DataFrame,
    task_events: DataFrame,
    machine_events: DataFrame,
    min_score: float = 4.0,
) -> DataFrame:
    """Return the machine hours in which any signal has an absolute robust z-score of at least `min_score`.

    The baseline is the median and 90th percentile of each signal's square root over the machine's active hours.
    Percentiles keep outliers from inflating the spread. Each row contains the hour's signals, the most
    anomalous `signal`, its `expected` value and its `score`. A `min_score` of 0 returns every hour.
    """
    hours = materialize(machine_hours(task_usage, task_events, machine_events))
    baselines = _compute_baselines(hours)
    return (
        hours.join(baselines, "machine_id")
        .filter(greatest(*map(_anomaly_score, _SIGNAL_MIN_STDDEVS)) >= min_score)
        .withColumn("finding", greatest(*map(_anomaly_struct, _SIGNAL_MIN_STDDEVS)))
        .select(*hours.columns, "finding.signal", "finding.expected", "finding.score")
    )


def machine_hours(
    task_usage: DataFrame, task_events: DataFrame, machine_events: DataFrame
) -> DataFrame:
    """Aggregate the signals for each machine hour with task usage, a task interruption or a machine removal.

    CPU and memory are fractions of the machine's maximum capacity, or of the largest machine's if unknown.
    """
    rates = {
        "cpu_load": "mean_cpu",
        "mem_load": "assigned_mem",
        "disk_load": "mean_disk_time",
    }
    machines = groups_of([task_usage, task_events], "machine_id")
    windows = split_by_period(
        deduplicate_usage_windows(machines.gather(task_usage), *rates.values()),
        HOUR_US,
        "hour",
    )
    parts = [
        windows.withColumns(
            {
                name: F.col(rate) * F.col("overlap_us") / HOUR_US
                for name, rate in rates.items()
            }
        )
    ]
    removals = machine_events.filter(is_event(REMOVE)).select("machine_id", "ts_us")
    for name, events in (
        ("n_interruptions", machine_interruptions(task_events)),
        ("n_removals", removals),
    ):
        distinct_events = machines.gather(events.filter(during_trace())).distinct()
        parts.append(
            distinct_events.withColumns(
                {"hour": period_index("ts_us", HOUR_US), name: lit(1)}
            )
        )
    hours = union_by_name(*parts).groupBy("machine_id", "hour")
    hours = hours.agg(
        *(greatest(F.sum(name), lit(0)).alias(name) for name in _SIGNAL_MIN_STDDEVS)
    )

    capacity_columns = {"cpu_load": "cpu_capacity", "mem_load": "mem_capacity"}
    capacities = machine_events.groupBy("machine_id").agg(
        *(F.max(col).alias(col) for col in capacity_columns.values())
    )
    normalized = {
        name: F.col(name) / when(F.col(col) > 0, F.col(col)).otherwise(1.0)
        for name, col in capacity_columns.items()
    }
    return (
        hours.join(capacities, "machine_id", "left")
        .withColumns(normalized)
        .drop(*capacity_columns.values())
    )


def _compute_baselines(hours: DataFrame) -> DataFrame:
    """Compute SIGNAL_median and SIGNAL_upper per machine, shrunk towards the fleet mean when history is short."""
    percentiles = {
        f"{name}_{stat}": percentile_approx(sqrt(name), list(_PERCENTILES.values()))[
            index
        ]
        for name in _SIGNAL_MIN_STDDEVS
        for index, stat in enumerate(_PERCENTILES)
    }
    machine_stats = materialize(
        hours.groupBy("machine_id").agg(
            count("*").alias("n"),
            *(expr.alias(name) for name, expr in percentiles.items()),
        )
    )
    n_hours = F.col("n")
    fleet_means = machine_stats.agg(
        *(
            (F.sum(F.col(name) * n_hours) / F.sum(n_hours)).alias(name)
            for name in percentiles
        )
    ).first()
    weight = n_hours / (n_hours + _FLEET_PRIOR_HOURS)
    return machine_stats.withColumns(
        {
            name: weight * F.col(name) + (1 - weight) * fleet_means[name]
            for name in percentiles
        }
    ).drop("n")


def _anomaly_score(signal: str) -> Column:
    median, p90 = (F.col(f"{signal}_{stat}") for stat in _PERCENTILES)
    return F.abs(sqrt(signal) - median) / greatest(
        (p90 - median) / _NORMAL_P90, lit(_SIGNAL_MIN_STDDEVS[signal])
    )


def _anomaly_struct(signal: str) -> Column:
    return make_struct(
        score=_anomaly_score(signal),
        signal=signal,
        expected=F.pow(f"{signal}_median", 2),
    )
