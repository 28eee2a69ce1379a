"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest

from tests.support import get_physical_plan, settings
from tracewright.queries import catalog


@pytest.fixture
def plan(spark, data_dir):
    """Yield a function that returns a query's executed plan, excluding reused exchanges.

    Automatic broadcast joins are disabled to simulate large tables.
    """

    def get_executed_plan(name: str) -> str:
        result = catalog()[name](spark, str(data_dir / "sf0.01"))
        result.collect()
        final_plan = get_physical_plan(result).partition("== Initial Plan ==")[0]
        return "\n".join(
            line for line in final_plan.splitlines() if "ReusedExchange" not in line
        )

    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        },
    ):
        yield get_executed_plan


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("task_runs", 1, 1),
        ("crash_loops", 1, 1),
        ("machine_status_history", 1, 1),
        ("cpu_memory_correlation", 1, 1),
        ("task_interruption_rate", 1, 2),
        ("job_locality", 1, 2),
        ("requested_vs_used", 2, 2),
        ("machine_utilization_hourly", 2, 2),
        ("job_rightsizing", 2, 4),
        ("job_cotenancy", 1, 2),
        ("usage_over_request", 2, 3),
        ("eviction_load_correlation", 2, 3),
        ("usage_by_eviction_count", 2, 4),
    ],
)
def test_each_log_is_scanned_once_and_shuffles_are_reused(plan, name, scans, shuffles):
    plan_text = plan(name)
    assert (plan_text.count("FileScan"), plan_text.count("Exchange")) == (
        scans,
        shuffles,
    )


def test_scans_prune_unused_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan("usage_by_event_count"))
    assert [re.findall(r"(\w+):", schema) for schema in schemas] == [
        ["start_us", "end_us", "machine_id", "max_mem", "max_cpu"],
        ["machine_id", "_bitmap"],
        ["ts_us", "machine_id"],
    ]


def get_usage_scan_stage(plan_text: str) -> str:
    return re.split(r"FileScan.*max_mem", plan_text)[0].rpartition("Exchange")[2]


def test_usage_counts_are_partially_aggregated_before_shuffle(plan):
    assert "partial_count" in get_usage_scan_stage(plan("job_rightsizing"))


def test_usage_rows_without_events_are_filtered_before_shuffle(spark, data_dir):
    result = catalog()["usage_by_event_count"](spark, str(data_dir / "sf0.01"))
    assert "BroadcastHashJoin" in get_usage_scan_stage(get_physical_plan(result))


def test_event_filters_are_pushed_down(plan):
    assert "In(event_type, [1,2,4])" in plan("eviction_recovery")


def test_daily_top_jobs_apply_window_group_limit_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .*Partial", plan("top_jobs_by_day"))


def test_scatter_sampling_avoids_global_sort(plan):
    assert "TakeOrderedAndProject" in plan("cpu_memory_scatter")
