"""Machine sizes, failure domains and status periods, from periodic machine status records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    grouping,
    lit,
    struct,
    trim,
    try_divide,
    upper,
    when,
)

from tracewright.functions.aggregates import latest_value
from tracewright.operators.charts import density_histogram
from tracewright.operators.frames import union_by_name
from tracewright.operators.groups import groups_of
from tracewright.operators.ordered import (
    next_non_null,
    group_sum,
    with_window_columns,
    previous_non_null,
    running_count,
)
from tracewright.sources.scratch import materialize

_ZONE = "failure_domain_1"
_RACK = "failure_domain_2"


def machine_size_density(machine_meta: DataFrame, bins: int = 100) -> DataFrame:
    """Compute density histograms of core count and memory size. Records are not deduplicated by machine."""
    return density_histogram(machine_meta, ["cpu_count", "mem_size"], bins)


def failure_domain_capacity(machine_meta: DataFrame) -> DataFrame:
    """Aggregate machine count, cores and memory by rack, by zone and overall, using each machine's latest known values."""
    latest_values = (
        latest_value(name, "ts").alias(name)
        for name in (_ZONE, _RACK, "cpu_count", "mem_size")
    )
    machines = materialize(machine_meta.groupBy("machine_id").agg(*latest_values))
    aggregations = [
        count("*").alias("n_machines"),
        F.sum("cpu_count").alias("total_cpus"),
        avg("cpu_count").alias("avg_cpu_count"),
        avg("mem_size").alias("avg_mem_size"),
    ]
    level = when(grouping(_RACK) == 0, "rack").otherwise("zone").alias("level")
    per_domain = machines.groupingSets([[_ZONE, _RACK], [_ZONE]], _ZONE, _RACK).agg(
        level, *aggregations
    )
    overall = machines.agg(lit("all").alias("level"), *aggregations)
    cpu_share = try_divide("total_cpus", overall.select("total_cpus").scalar())
    return union_by_name(per_domain, overall).select(
        "level", *per_domain.drop("level").columns, cpu_share.alias("cpu_share")
    )


def machine_status_history(machine_meta: DataFrame) -> DataFrame:
    """Build each machine's status history as contiguous [from_ts, to_ts) periods (SCD Type 2).

    to_ts is null for the current period. Statuses are trimmed and uppercased. If a machine has
    several statuses at the same timestamp, the lexicographically smallest is used.
    """
    machine_groups = groups_of(machine_meta, "machine_id")
    normalized = machine_meta.select(
        "machine_id", "ts", upper(trim("status")).alias("status")
    )
    deduplicated = (
        machine_groups.gather(normalized.filter(col("status") != ""))
        .groupBy("machine_id", "ts")
        .agg(F.min("status").alias("status"))
    )
    numbered = with_window_columns(
        deduplicated,
        machine_groups,
        ["ts"],
        before=previous_non_null("status"),
        number=running_count(),
        total=group_sum(lit(1)),
    )
    status_changes = numbered.filter(~col("status").eqNullSafe(col("before")))
    periods = with_window_columns(
        status_changes,
        machine_groups,
        ["ts"],
        after=next_non_null(struct("ts", "number")),
    )
    return periods.select(
        "machine_id",
        col("ts").alias("from_ts"),
        col("after.ts").alias("to_ts"),
        "status",
        (coalesce("after.number", col("total") + 1) - col("number")).alias("n_records"),
    )
