"""Workload consolidation: bin-pack running tasks onto fewer machines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lead,
    least,
    lit,
    sequence,
    zeroifnull,
)

from tracewright.functions.time import ceil_period_index
from tracewright.operators.packing import first_fit_decreasing
from tracewright.plans.capacity import get_trace_horizon, machine_states
from tracewright.plans.lifecycle import build_runs
from tracewright.trace import ADD, HOUR_US, TASK_KEY_COLUMNS


def consolidation_plan(
    task_events: DataFrame, machine_events: DataFrame, step_us: int = HOUR_US
) -> DataFrame:
    """Bin-pack the requests of running tasks onto the online machines at every multiple of `step_us`.

    Uses first-fit decreasing: tasks are assigned largest first to the largest machine with enough free
    capacity, so machines left empty could be powered off. target_machine_id is null if a task does not
    fit on any machine. Null requests and capacities are treated as 0.
    """
    horizon_us = get_trace_horizon(machine_events).first().horizon_us
    n_ticks = 0 if horizon_us is None else horizon_us // step_us + 1

    def explode_ticks(
        df: DataFrame, start_tick: Column, end_tick_exclusive: Column, *keys: str
    ) -> DataFrame:
        tick_ranges = df.withColumns(
            {"first": start_tick, "last": least(end_tick_exclusive, lit(n_ticks)) - 1}
        ).filter("first <= last")
        resource_columns = (zeroifnull(name).alias(name) for name in ("cpu", "mem"))
        return tick_ranges.select(
            explode(sequence("first", "last")).alias("problem"),
            *keys,
            *resource_columns
        )

    runs = build_runs(task_events, "cpu_request", "mem_request")
    runs = runs.withColumnsRenamed({"cpu_request": "cpu", "mem_request": "mem"})
    runs = runs.withColumn(
        "end_us", coalesce("end_us", get_trace_horizon(task_events).scalar())
    )
    running_tasks = explode_ticks(
        runs,
        ceil_period_index("start_us", step_us),
        ceil_period_index("end_us", step_us),
        *TASK_KEY_COLUMNS
    )

    next_change_tick = lead("tick").over(
        Window.partitionBy("machine_id").orderBy("tick")
    )
    states = machine_states(machine_events, step_us).withColumns(
        {"until": next_change_tick, "bin_id": col("machine_id")}
    )
    online_machines = explode_ticks(
        states.filter(col("power") == ADD), col("tick"), col("until"), "bin_id"
    )

    assignments = first_fit_decreasing(running_tasks, online_machines, TASK_KEY_COLUMNS)
    assignments = assignments.select(
        col("problem") * step_us, *TASK_KEY_COLUMNS, "cpu", "mem", "bin_id"
    )
    return assignments.toDF(
        "at_us", *TASK_KEY_COLUMNS, "cpu_request", "mem_request", "target_machine_id"
    )
