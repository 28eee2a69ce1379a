"""Explicit schemas for the five trace logs. Schemas are never inferred from the data."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tracewright.trace import DAY_US, SECOND_US

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()


@dataclass(frozen=True, eq=False)
class LogSpec:
    """A log's name, columns in file order, non-nullable columns, time column and day length in that column's unit."""

    name: str
    columns: dict[str, DataType]
    required: tuple[str, ...]
    time_column: str = "ts_us"
    day_length: int = DAY_US

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.columns.items()]
        )


MACHINE_EVENTS = LogSpec(
    "machine_events",
    {
        "ts_us": BIGINT,
        "machine_id": BIGINT,
        "event_type": INT,
        "platform_id": STRING,
        "cpu_capacity": DOUBLE,
        "mem_capacity": DOUBLE,
    },
    required=("ts_us", "machine_id", "event_type"),
)

JOB_EVENTS = LogSpec(
    "job_events",
    {
        "ts_us": BIGINT,
        "missing_info": INT,
        "job_id": BIGINT,
        "event_type": INT,
        "user_name": STRING,
        "scheduling_class": INT,
        "job_name": STRING,
        "logical_job_name": STRING,
    },
    required=("ts_us", "job_id", "event_type"),
)

TASK_EVENTS = LogSpec(
    "task_events",
    {
        "ts_us": BIGINT,
        "missing_info": INT,
        "job_id": BIGINT,
        "task_index": INT,
        "machine_id": BIGINT,
        "event_type": INT,
        "user_name": STRING,
        "scheduling_class": INT,
        "priority": INT,
        "cpu_request": DOUBLE,
        "mem_request": DOUBLE,
        "disk_request": DOUBLE,
        "has_constraint": INT,
    },
    required=("ts_us", "job_id", "task_index", "event_type", "priority"),
)

TASK_USAGE = LogSpec(
    "task_usage",
    {
        "start_us": BIGINT,
        "end_us": BIGINT,
        "job_id": BIGINT,
        "task_index": INT,
        "machine_id": BIGINT,
        "mean_cpu": DOUBLE,
        "canonical_mem": DOUBLE,
        "assigned_mem": DOUBLE,
        "cache_usage": DOUBLE,
        "total_cache": DOUBLE,
        "max_mem": DOUBLE,
        "mean_disk_time": DOUBLE,
        "mean_disk_space": DOUBLE,
        "max_cpu": DOUBLE,
        "max_disk_time": DOUBLE,
        "cpi": DOUBLE,
        "mai": DOUBLE,
        "sample_portion": DOUBLE,
        "agg_type": INT,
        "sampled_cpu": DOUBLE,
    },
    required=("start_us", "end_us", "job_id", "task_index", "machine_id"),
    time_column="start_us",
)

MACHINE_META = LogSpec(
    "machine_meta",
    {
        "machine_id": STRING,
        "ts": BIGINT,
        "failure_domain_1": STRING,
        "failure_domain_2": STRING,
        "cpu_count": INT,
        "mem_size": DOUBLE,
        "status": STRING,
    },
    required=("machine_id", "ts"),
    time_column="ts",
    day_length=DAY_US // SECOND_US,
)

LOGS = {
    log.name: log
    for log in (MACHINE_EVENTS, JOB_EVENTS, TASK_EVENTS, TASK_USAGE, MACHINE_META)
}
