"""Tests that compare every exact query with its reference SQL in DuckDB."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import SQL, assert_matches_sql, assert_scalable_plan, settings
from tracewright.operators.groups import MIN_HOT_ROWS_SETTING
from tracewright.queries import catalog

QUERIES = catalog()

ORDERED_QUERIES = {
    "scheduling_class_distribution",
    "eviction_rate_by_class",
    "job_spread",
    "job_spread_preview",
    "events_per_usage_window",
    "usage_by_event_count",
    "usage_by_eviction_count",
}

SKEW_AWARE_QUERIES = """
    capacity_loss capacity_loss_by_day cpi_by_colocation crash_loops events_per_usage_window eviction_causes
    eviction_load_correlation eviction_rate_by_load eviction_rate_by_priority eviction_recovery eviction_survival
    extract_subtrace finding_uncertainty job_colocation job_cotenancy job_rightsizing machine_availability
    machine_downtime machine_excess_failures machine_load_peaks machine_overcommit machine_status_history
    machine_utilization_hourly outage_impact placement_violations platform_reliability preemption_cascades
    priority_inversions reconcile_runs_with_usage recurring_jobs request_usage_correlation requested_vs_used_hourly
    scheduling_delay shared_outage_groups straggler_tasks stream_eviction_context stream_interruption_bursts
    stream_machine_outages stream_overload_alerts task_queue_timeline task_runs task_transition_audit
    task_usage_series usage_by_event_count usage_by_eviction_count usage_over_request wasted_cpu_by_outcome
""".split()


def run_comparisons_concurrently(spark, request, trace_dir: str) -> dict[str, Future]:
    """Run the SQL comparisons for all selected tests that use the requesting fixture.

    They run concurrently because a single small query leaves most cores idle.
    """

    def check_query(name: str) -> None:
        result = QUERIES[name](spark, trace_dir)
        assert_scalable_plan(result)
        assert_matches_sql(result, name, trace_dir, ordered=name in ORDERED_QUERIES)

    query_names = {
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    }
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(check_query, name) for name in sorted(query_names)}


@pytest.fixture(scope="module", params=["sample", "tangled", "hollow", "empty"])
def comparisons(spark, request, data_dir) -> dict[str, Future]:
    trace_dir = (
        str(data_dir / "sf0.01")
        if request.param == "sample"
        else request.getfixturevalue(request.param)
    )
    return run_comparisons_concurrently(spark, request, trace_dir)


@pytest.fixture(scope="module")
def comparisons_under_skew(spark, request, tangled) -> dict[str, Future]:
    with settings(spark, {MIN_HOT_ROWS_SETTING: 8}):
        return run_comparisons_concurrently(spark, request, tangled)


@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", SKEW_AWARE_QUERIES)
def test_splitting_hot_groups_preserves_results(comparisons_under_skew, name):
    comparisons_under_skew[name].result()


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL.keys()))
def test_query_without_reference_sql_returns_no_rows_for_empty_trace(
    spark, empty, name
):
    assert QUERIES[name](spark, empty).collect() == []
