"""Chained aggregations and window functions scale by adding Spark tasks, keeping partition sizes bounded."""

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tests.support import get_physical_plan, settings
from tracewright.jobs.usage_series import build_usage_series
from tracewright.operators.frames import explode_records, make_struct
from tracewright.operators.groups import MIN_HOT_ROWS_SETTING, ROWS_PER_TASK_SETTING
from tracewright.plans.reconciliation import reconcile_runs_with_usage
from tracewright.sources.scratch import materialize
from tracewright.trace import FINISH, SCHEDULE, SLOT_US

ROWS_PER_TASK = 200


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with settings(
        spark, {MIN_HOT_ROWS_SETTING: 100, ROWS_PER_TASK_SETTING: ROWS_PER_TASK}
    ):
        yield


def make_single_window_usage(spark: SparkSession, n_tasks: int) -> DataFrame:
    values = {
        "task_index": 0,
        "machine_id": 1,
        "start_us": SLOT_US,
        "end_us": 2 * SLOT_US,
    }
    values |= {"mean_cpu": 0.5, "assigned_mem": 0.25}
    columns = {name: lit(value) for name, value in values.items()}
    return materialize(spark.range(n_tasks).toDF("job_id").withColumns(columns))


@pytest.mark.parametrize("n_tasks", [2000, 8000])
def test_usage_series_partition_size_is_bounded(spark, n_tasks):
    partition_sizes = (
        build_usage_series(make_single_window_usage(spark, n_tasks))
        .rdd.glom()
        .map(len)
        .collect()
    )
    assert (
        sum(partition_sizes) == n_tasks and max(partition_sizes) < 1.5 * ROWS_PER_TASK
    )


@pytest.mark.parametrize("n_tasks", [2000, 8000])
def test_reconciliation_partition_size_is_bounded(spark, n_tasks):
    usage = make_single_window_usage(spark, n_tasks)
    events = usage.select("job_id", "task_index", "machine_id")
    events = events.withColumns({"ts_us": lit(1), "event_type": lit(SCHEDULE)})
    partition_sizes = (
        reconcile_runs_with_usage(events, usage).rdd.glom().map(len).collect()
    )
    assert sum(partition_sizes) == n_tasks and max(partition_sizes) < ROWS_PER_TASK


def make_early_start_events(usage: DataFrame) -> DataFrame:
    events = explode_records(
        make_struct(ts_us=1, event_type=SCHEDULE),
        make_struct(ts_us=col("end_us"), event_type=FINISH),
    )
    return materialize(usage.select("job_id", "task_index", "machine_id", events))


def test_reconciliation_partition_size_is_bounded_with_hot_key(spark):
    n_tasks = 2000
    usage = make_single_window_usage(spark, n_tasks)
    start = col("job_id") * SLOT_US
    hot_usage = usage.withColumns(
        {"job_id": lit(n_tasks), "start_us": start, "end_us": start + SLOT_US}
    )
    partitions = (
        reconcile_runs_with_usage(
            make_early_start_events(usage), usage.unionByName(hot_usage)
        )
        .rdd.glom()
        .collect()
    )
    assert sorted(tuple(row) for partition in partitions for row in partition) == [
        *((job_id, 0, 1, 1, SLOT_US, "unmeasured") for job_id in range(n_tasks)),
        (n_tasks, 0, 1, 0, n_tasks * SLOT_US, "unexplained"),
    ]
    assert max(map(len, partitions)) < ROWS_PER_TASK


def test_runs_and_windows_are_shuffled_before_explode(spark):
    usage = make_single_window_usage(spark, 10)
    plan = get_physical_plan(
        reconcile_runs_with_usage(make_early_start_events(usage), usage)
    )
    after_shuffle, _, before_shuffle = plan.partition("Exchange")
    assert "Generate" in after_shuffle and "Generate" not in before_shuffle
