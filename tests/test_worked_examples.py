"""Check queries against hand-computed results for a small synthetic CSV trace."""

import pytest

from tests.support import assert_rows_equal, make_log
from tracewright.plans import (
    capacity,
    downtime,
    evictions,
    lifecycle,
    load,
    placement,
    preemption,
    requests,
    scheduling,
    usage,
)
from tracewright.queries import catalog
from tracewright.sources.logs import JOB_EVENTS, MACHINE_EVENTS, TASK_EVENTS, TASK_USAGE
from tracewright.sources.readers import read_log, read_logs
from tracewright.trace import AFTER_TRACE_US, EVICT, FAIL, FINISH, SCHEDULE, SECOND_US

SHARDS = {
    # Machine 1 has a simple outage, 2 is resized while down, 3 never recovers, 4 has null capacity,
    # and 5 is added twice and falls on a histogram bin edge.
    "machine_events": """
        0,1,0,pA,0.5,0.5  0,2,0,pA,0.25,0.25  0,3,0,pB,1,1  0,4,0,pB,,
        100,1,1,pA,0.5,0.5  200,2,1,pA,0.25,0.25  250,2,2,pA,0.5,0.25  300,1,0,pA,0.5,0.5
        400,5,0,pC,0.6,0.5  500,5,0,pC,0.6,0.5  600,2,0,pA,0.5,0.25  1000,3,1,pB,1,1
    """,
    "job_events": """
        0,,10,0,u1,0,j10,l10  1,,11,0,u2,0,j11,l11  2,,9,0,u1,3,j9,l9
        3,,9,1,u1,3,j9,l9  5,,10,1,u1,0,j10,l10  9,,10,2,u1,0,j10,l10
    """,
    # Job 10 runs on one machine, job 11 on two, and job 9 has one task that is killed, rescheduled elsewhere and finishes.
    "task_events": """
        0,,10,0,,0,u1,0,0,0.25,0.125,0,0  900,,10,0,1,1,u1,0,0,0.25,0.125,0,0  950,,10,1,1,1,u1,0,0,0.5,,0,0
        1000,,10,0,1,2,u1,0,0,1,0.5,0,0  1200,,10,1,1,4,u1,0,0,0.125,0.25,0,0  100,,11,0,1,1,u2,1,2,0.5,0.5,0,0
        100,,11,1,2,1,u2,1,2,,,,  1100,,11,1,2,3,u2,1,2,,,,  100,,9,0,2,1,u1,3,9,0.25,0.25,0,1
        200,,9,0,2,5,u1,3,9,0.25,0.25,0,1  300,,9,0,3,1,u1,3,9,0.25,0.25,0,1  2000,,9,0,3,4,u1,3,9,0.25,0.25,0,1
    """,
    "task_usage": """
        900,1200,10,0,1,0.125,,0.25,,,0.25,,,0.25,,,,,,  900,1200,10,1,1,0.25,,0.5,,,0.75,,,0.75,,,,,,
        1200,1500,10,0,1,0.375,,0.75,,,0.5,,,0.5,,,,,,  900,1200,11,1,2,0.5,,,,,1,,,1,,,,,,
    """,
    "machine_meta": "m_1,0,1,a,96,100,USING  m_1,50,1,a,96,100,USING  m_2,0,2,b,64,100,USING  m_3,0,2,b,,100,USING",
}

EXPECTED = {
    "cpu_capacity_histogram": [
        (0, 0.0, 0.2, 0, 4),
        (1, 0.2, 0.4, 1, 4),
        (2, 0.4, 0.6, 1, 4),
        (3, 0.6, 0.8, 1, 4),
        (4, 0.8, 1.0, 1, 4),
    ],
    "machine_downtime": [
        (1, 100, 300, 200, 0.5, 100, True),
        (2, 200, 600, 400, 0.5, 200, True),
        (5, 400, 500, 100, 0.6, 60, False),
    ],
    "capacity_loss": [(360, 1000, 2.85, 100 * 360 / 2490, 100 * 300 / 2350)],
    "scheduling_class_distribution": [
        ("job", 0, 4, 2),
        ("job", 3, 2, 1),
        ("task", 0, 5, 2),
        ("task", 1, 3, 2),
        ("task", 3, 4, 1),
    ],
    "eviction_rate_by_class": [
        ("job", 0, 4, 1, 0.25, 0.5),
        ("job", 3, 2, 0, 0, 0),
        ("task", 0, 5, 1, 0.2, 0.5),
        ("task", 1, 3, 0, 0, 0),
        ("task", 3, 4, 0, 0, 0),
    ],
    "job_spread": [(9, 1, 2, 2), (10, 2, 2, 1), (11, 2, 2, 2)],
    "job_locality": [(3, 2, 2, 200 / 3, 100, 1, 100 / 3, 50)],
    "requested_vs_used": [
        (10, 0, 0.5, 0.25, 0.25, 0.5, 0.375, 0.375),
        (10, 1, 0.125, 0.25, 0.25, 0.5, 0.75, 0.75),
    ],
    "events_per_usage_window": [
        (1, 900, 1200, 4, 0.5, 0.5, 2, 1),
        (2, 900, 1200, 1, 1, 1, 1, 0),
    ],
    "usage_by_event_count": [(1, 1, 1, 1), (4, 0.5, 0.5, 1)],
    "usage_by_eviction_count": [(0, 0.75, 0.75, 2), (1, 0.5, 0.5, 1)],
    "task_usage_profile": [
        (10, 0, 0.25, 0.5, 0.375, 0.375),
        (10, 1, 0.25, 0.5, 0.75, 0.75),
        (11, 1, 0.5, None, 1, 1),
    ],
    "cpu_memory_correlation": [(-0.2, 1, 1, 1)],
    "task_interruption_rate": [(5, 3, 60, 1)],
    "outage_impact": [(1, 100, 0, 0, 0), (2, 200, 2, 2, 200), (3, 1000, 1, 1, 700)],
    "stream_machine_outages": [
        (1, 100, 300, 200),
        (2, 200, 600, 400),
        (3, 1000, None, None),
    ],
}


@pytest.fixture(scope="module")
def trace(tmp_path_factory) -> str:
    """Write a CSV trace with one file per machine log and two shards for each other log."""
    trace_dir = tmp_path_factory.mktemp("csv_trace")
    for name, text in SHARDS.items():
        lines = text.split()
        if name.startswith("machine"):
            (trace_dir / f"{name}.csv").write_text("\n".join(lines))
            continue
        (trace_dir / name).mkdir()
        for shard in (0, 1):
            (trace_dir / name / f"shard-0000{shard}-of-00002.csv").write_text(
                "\n".join(lines[shard::2]) + "\n"
            )
    return str(trace_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, trace, name):
    assert_rows_equal(catalog()[name](spark, trace), EXPECTED[name])


def test_density_includes_upper_edge_and_widens_range_for_constant_column(spark, trace):
    bins = catalog()["machine_size_density"](spark, trace)
    assert bins.count() == 200
    assert_rows_equal(
        bins.filter("n > 0").select("measure", "bin", "n", "density"),
        [
            ("cpu_count", 0, 1, 1 / 0.96),
            ("cpu_count", 99, 2, 2 / 0.96),
            ("mem_size", 50, 4, 100),
        ],
    )


def test_class_metrics_accept_single_log(spark, trace):
    jobs, tasks = read_logs(spark, trace, JOB_EVENTS, TASK_EVENTS)
    assert_rows_equal(
        scheduling.scheduling_class_distribution(jobs, None),
        EXPECTED["scheduling_class_distribution"][:2],
    )
    assert_rows_equal(
        evictions.eviction_rate_by_class(None, tasks),
        EXPECTED["eviction_rate_by_class"][2:],
    )


def test_keep_quiet_includes_windows_without_events(spark, trace):
    windows = load.events_per_usage_window(
        *read_logs(spark, trace, TASK_USAGE, TASK_EVENTS), keep_quiet=True
    )
    assert_rows_equal(
        windows,
        [*EXPECTED["events_per_usage_window"], (1, 1200, 1500, 0, 0.5, 0.5, 0, 0)],
        ordered=True,
    )


def test_machines_outside_bins_count_only_in_total(spark, trace):
    bins = capacity.cpu_capacity_histogram(
        read_log(spark, trace, MACHINE_EVENTS), edges=[0.3, 0.5, 0.6]
    )
    assert_rows_equal(bins, [(0, 0.3, 0.5, 0, 4), (1, 0.5, 0.6, 2, 4)])


def test_sample_and_preview_sizes_are_configurable(spark, trace):
    events, task_usage = read_logs(spark, trace, TASK_EVENTS, TASK_USAGE)
    assert_rows_equal(
        placement.job_spread_preview(events, n_jobs=2),
        EXPECTED["job_spread"][:2],
        ordered=True,
    )
    assert usage.cpu_memory_scatter(task_usage, max_tasks=1).count() == 2
    assert requests.request_usage_scatter(events, task_usage, max_tasks=1).count() == 4


def test_large_timestamps_keep_microsecond_precision(spark):
    base_us = 2_500_000_000_000
    rows = [
        (base_us + 1, 1, 1, 0.5),
        (base_us + 4, 1, 0, 0.5),
        (AFTER_TRACE_US, 1, 0, 0.5),
    ]
    events = make_log(
        spark, MACHINE_EVENTS, "ts_us machine_id event_type cpu_capacity", *rows
    )
    assert_rows_equal(
        downtime.capacity_loss(events).select("lost_cpu_us", "horizon_us"),
        [(1.5, base_us + 4)],
    )


def test_correlation_is_null_for_constant_column(spark):
    task_usage = make_log(
        spark, TASK_USAGE, "mean_cpu assigned_mem", *[(0.1, n / 7) for n in range(50)]
    ).repartition(7)
    assert_rows_equal(
        usage.cpu_memory_correlation(task_usage), [(None, None, None, None)]
    )


def test_usage_window_can_end_at_after_trace_sentinel(spark):
    task_usage = make_log(
        spark, TASK_USAGE, "machine_id start_us end_us", (1, 0, AFTER_TRACE_US)
    )
    events = make_log(
        spark,
        TASK_EVENTS,
        "machine_id ts_us event_type",
        (1, 0, 2),
        (1, 5, 2),
        (1, AFTER_TRACE_US, 2),
    )
    assert_rows_equal(
        load.events_per_usage_window(task_usage, events).select(
            "n_events", "n_evictions"
        ),
        [(1, 1)],
    )


def test_crash_loop_threshold_is_configurable(spark):
    terminal_events = [
        (1, 0, ts_us, code)
        for ts_us, code in enumerate([FAIL, FAIL, FINISH, FAIL], start=1)
    ]
    events = make_log(
        spark, TASK_EVENTS, "job_id task_index ts_us event_type", *terminal_events
    )
    assert_rows_equal(
        lifecycle.crash_loops(events, min_failures=2), [(1, 0, 1, 2, 2, 0, FINISH)]
    )


def test_long_preemption_cascade_resolves_to_root_task(spark):
    rows = []
    for job in range(1, 41):
        rows += [
            (job, 0, job * 10 * SECOND_US, job, EVICT, 0),
            (job - 1, 0, job * 10 * SECOND_US, job, SCHEDULE, 1),
        ]
    events = make_log(
        spark,
        TASK_EVENTS,
        "job_id task_index ts_us machine_id event_type priority",
        *rows,
    )
    cascades = preemption.preemption_cascades(events).select(
        "job_id", "by_job_id", "depth", "root_job_id"
    )
    assert_rows_equal(cascades, [(job, job - 1, job, 0) for job in range(1, 41)])


def test_task_does_not_preempt_itself(spark):
    rows = [
        (1, 0, 10, 5, EVICT, 0),
        (1, 0, 11, 5, SCHEDULE, 4),
        (1, 0, 12, 5, SCHEDULE, 4),
        (2, 0, 13, 5, SCHEDULE, 4),
    ]
    events = make_log(
        spark,
        TASK_EVENTS,
        "job_id task_index ts_us machine_id event_type priority",
        *rows,
    )
    assert_rows_equal(
        preemption.preemption_cascades(events, span_us=3).select("job_id", "by_job_id"),
        [(1, 2)],
    )
    assert_rows_equal(preemption.preemption_cascades(events, span_us=2), [])
