"""Streaming jobs that maintain result tables from task events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, count_if, when

from tracewright.functions.events import is_event, life_cycle_rank
from tracewright.functions.time import before_trace_end, period_index
from tracewright.operators.frames import make_struct
from tracewright.sources.tables import KeyedTable
from tracewright.streaming.base import StreamJob, UpsertJob
from tracewright.trace import (
    EVICT,
    HOUR_US,
    LIFE_CYCLE_ORDER,
    PENDING_EVENTS,
    RUNNING_EVENTS,
    TASK_KEY_COLUMNS,
)


class EvictionRates(UpsertJob):
    """Compute the task event count, eviction count and eviction rate per hour and scheduling class."""

    keys = ("hour", "scheduling_class")

    def prepare(self, task_events: DataFrame) -> DataFrame:
        return (
            task_events.filter(before_trace_end())
            .groupBy(period_index("ts_us", HOUR_US).alias("hour"), "scheduling_class")
            .agg(
                count("*").alias("n_events"),
                count_if(is_event(EVICT)).alias("n_evictions"),
            )
            .withColumn("probability", col("n_evictions") / col("n_events"))
        )


class TaskStateTracker(StreamJob):
    """Track the latest event, state and machine for each task.

    This job does not use Spark's state store. Each micro-batch upserts its task states into the result table,
    which merges them with existing rows by event time, so late-arriving data cannot overwrite newer state.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark, f"{folder}/result", TASK_KEY_COLUMNS, merge=_get_latest_states
        )

    def prepare(self, task_events: DataFrame) -> DataFrame:
        events = task_events.filter(before_trace_end() & is_event(*LIFE_CYCLE_ORDER))
        timestamp_cols = (col("ts_us").alias(name) for name in ("first_us", "last_us"))
        return events.select(
            *TASK_KEY_COLUMNS, *timestamp_cols, "event_type", "machine_id"
        )

    def store(self, batch: DataFrame, tag: str) -> None:
        self.table.upsert(_get_latest_states(batch), tag=tag)

    def result(self) -> DataFrame:
        return self.table.read()


def _get_latest_states(states: DataFrame) -> DataFrame:
    # Bitwise NOT reverses the sort order, so max() breaks ties by the lowest machine_id. Nulls still rank lowest.
    event = make_struct(
        ts_us=col("last_us"),
        rank=life_cycle_rank(),
        type=col("event_type"),
        machine=bitwise_not("machine_id"),
    )
    state = when(is_event(*PENDING_EVENTS), "pending").when(
        is_event(*RUNNING_EVENTS), "running"
    )
    return (
        states.groupBy(*TASK_KEY_COLUMNS)
        .agg(F.min("first_us").alias("first_us"), F.max(event).alias("latest"))
        .select(
            *TASK_KEY_COLUMNS,
            "first_us",
            col("latest.ts_us").alias("last_us"),
            col("latest.type").alias("event_type"),
            bitwise_not("latest.machine").alias("machine_id"),
        )
        .withColumn("state", state.otherwise("ended"))
    )
