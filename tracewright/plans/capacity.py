"""Fleet capacity: its distribution across machines and its totals over time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tracewright.functions.aggregates import earliest_value, latest_reading
from tracewright.functions.events import is_event
from tracewright.functions.time import before_trace_end, ceil_period_index
from tracewright.operators.charts import histogram
from tracewright.operators.timeline import totals_over_time
from tracewright.trace import ADD, HOUR_US, REMOVE

# Default CPU capacity bin edges, as fractions of the largest machine's capacity.
CAPACITY_EDGES = (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)


def get_trace_horizon(events: DataFrame) -> DataFrame:
    """Return one row with horizon_us, the timestamp of the log's last event before the end of the trace."""
    return events.filter(before_trace_end()).agg(F.max("ts_us").alias("horizon_us"))


def max_cpu_capacity(machine_events: DataFrame) -> DataFrame:
    """(machine_id, cpu_capacity): the most CPU that each machine ever had."""
    return machine_events.groupBy("machine_id").agg(
        F.max("cpu_capacity").alias("cpu_capacity")
    )


def machine_state_aggregates() -> dict[str, Column]:
    """Return aggregates for a machine's latest ADD or REMOVE event (ADD wins ties) and its latest capacities."""
    return {
        "power": latest_reading(when(is_event(ADD, REMOVE), col("event_type"))),
        "cpu": latest_reading("cpu_capacity"),
        "mem": latest_reading("mem_capacity"),
    }


def cpu_capacity_histogram(
    machine_events: DataFrame, edges: Sequence[float] = CAPACITY_EDGES
) -> DataFrame:
    """Count machines per CPU capacity bin. Each machine is counted once, using its first logged capacity."""
    machines = machine_events.groupBy("machine_id").agg(
        earliest_value("cpu_capacity").alias("cpu_capacity")
    )
    return histogram(machines, "cpu_capacity", edges).withColumnsRenamed(
        {"n": "n_machines", "total": "total_machines"}
    )


def machine_states(machine_events: DataFrame, step_us: int) -> DataFrame:
    """Return (machine_id, tick, power, cpu, mem) for each tick at which a machine's new readings take effect."""
    state_aggs = machine_state_aggregates()
    cumulative_window = Window.partitionBy("machine_id").orderBy("tick")
    return (
        machine_events.filter(before_trace_end())
        .groupBy("machine_id", ceil_period_index("ts_us", step_us).alias("tick"))
        .agg(*(expr.alias(name) for name, expr in state_aggs.items()))
        .withColumns(
            {name: F.min(name).over(cumulative_window)["value"] for name in state_aggs}
        )
    )


def fleet_capacity_timeline(
    machine_events: DataFrame, step_us: int = HOUR_US
) -> DataFrame:
    """Return the number of online machines and their total CPU and memory at each multiple of `step_us`.

    Capacities are forward-filled until the machine reports a new value; unknown capacities count as 0.
    """

    def zero_if_offline(amount: Column) -> Column:
        return coalesce(when(col("power") == ADD, amount), lit(0))

    totals = totals_over_time(
        machine_states(machine_events, step_us),
        ["machine_id"],
        step_us,
        get_trace_horizon(machine_events).first().horizon_us,
        n_online=zero_if_offline(lit(1)),
        online_cpu=zero_if_offline(col("cpu").cast("decimal(36, 18)")),
        online_mem=zero_if_offline(col("mem").cast("decimal(36, 18)")),
    )
    return totals.withColumns(
        {name: col(name).cast("double") for name in ("online_cpu", "online_mem")}
    )
