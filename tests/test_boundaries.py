"""Synthetic boundary cases for each query definition, with hand-computed expected results."""

import math
from concurrent.futures import Future, ThreadPoolExecutor
from hashlib import md5
from itertools import combinations
from statistics import StatisticsError, correlation

import pytest

from tests.support import make_arrow_log, assert_rows_equal, collect_rows, write_trace
from tests.synthetic import make_archived_lines, make_empty_trace
from tracewright.queries import catalog
from tracewright.sources.logs import (
    JOB_EVENTS,
    MACHINE_EVENTS,
    MACHINE_META,
    TASK_EVENTS,
    TASK_USAGE,
    LogSpec,
)
from tracewright.trace import (
    ADD,
    AFTER_TRACE_US,
    EVICT,
    FAIL,
    FINISH,
    KILL,
    REMOVE,
    SCHEDULE,
    SUBMIT,
)
from tracewright.trace import DAY_US as DAY
from tracewright.trace import HOUR_US as H
from tracewright.trace import MINUTE_US as M
from tracewright.trace import SECOND_US as S
from tracewright.trace import SLOT_US as SLOT

_ = None

MACHINE_COLUMNS = "machine_id ts_us event_type"
TASK_COLUMNS = "job_id task_index ts_us event_type machine_id"
USAGE_COLUMNS = "job_id task_index machine_id start_us end_us mean_cpu assigned_mem max_cpu max_mem cpi"


def log(spec: LogSpec, columns: str, *rows: tuple) -> dict:
    """Build a log table keyed by its name. Omitted trailing values are padded with nulls."""
    n_columns = len(columns.split())
    return {
        spec.name: make_arrow_log(
            spec, columns, [(*row, *[None] * (n_columns - len(row))) for row in rows]
        )
    }


def lines(*rows: tuple[str, str]) -> dict:
    return {
        "shard_lines": make_archived_lines(
            [(f"d/{name}/shard-00001-of-00002.csv", name, text) for name, text in rows]
        )
    }


# Machine 1 is down for an hour and returns with less CPU, 2 is removed and re-added at the same timestamp,
# and 3 has null capacity.
FLEET = log(
    MACHINE_EVENTS,
    f"{MACHINE_COLUMNS} platform_id cpu_capacity mem_capacity",
    *[(1, 0, ADD, "a", 0.5, 0.5), (1, H, REMOVE), (1, 2 * H, ADD, _, 0.25)],
    *[
        (2, 0, ADD, "b", 1.0, 1.0),
        (2, H, REMOVE),
        (2, H, ADD),
        (2, AFTER_TRACE_US, REMOVE),
    ],
    *[(3, H + 1, ADD), (3, 3 * H, REMOVE)],
) | lines(("machine_events", "5,1,2,,0.75,0.75"), ("machine_events", "7,4,2,,,"))
FLEET_EXPECTED = {
    "fleet_capacity_timeline": [
        (0, 2, 1.5, 1.5),
        (H, 1, 1, 1),
        (2 * H, 3, 1.25, 1.5),
        (3 * H, 2, 1.25, 1.5),
    ],
    "machine_availability": [
        (1, 2 * H, H, 1, 2 / 3, 2 * H, H),
        (2, 3 * H, 0, 1, 1, 3 * H, 0),
        (3, 2 * H - 1, 0, 1, 1, 2 * H - 1, _),
    ],
    "platform_reliability": [
        ("a", 1, 1, 1, 2 / 3, 2 * H),
        ("b", 1, 1, 1, 1, 3 * H),
        (_, 1, 1, 1, 1, 2 * H - 1),
    ],
    "upsert_machine_state": [
        *[(1, 2 * H, True, 0.25, 0.75), (2, H, True, 1, 1)],
        *[(3, 3 * H, False, _, _), (4, 7, _, _, _)],
    ],
}

# One window is measured twice, one ends exactly a second after its run, and one has zero length and an unknown task.
USAGE_WINDOWS = [
    (1, 0, 1, M, 3 * M, 0.25, 0.25, 0.5, 0.25, 1.0),
    (1, 0, 1, M, 3 * M, 0.75, _, 0.25, 0.5, _),
    (1, 0, 1, 5 * M, 8 * M + S, 0.5, 0.25, 0.5, 0.25, 4.0),
    (2, 0, 1, 6 * M, 11 * M, 0.125, 0.5, 0.125, _, 2.0),
    (4, 0, 2, 7 * M, 7 * M, 1.0, _, _, _, _),
]

# Task 1/0 is evicted and later finishes, 1/1 is rescheduled on another machine with no terminal event,
# and 2/0 is queued, then runs until EVICT and FAIL events with the same timestamp.
WORKLOAD = (
    log(
        TASK_EVENTS,
        f"{TASK_COLUMNS} priority scheduling_class cpu_request mem_request",
        *[
            (1, 0, 10, SUBMIT, _, 0, 0),
            (1, 0, M, SCHEDULE, 1, 0, 0, 0.5, 0.25),
            (1, 0, 3 * M, EVICT, 1, 0, 0),
        ],
        *[
            (1, 0, 3 * M, SUBMIT, _, 0, 0),
            (1, 0, 5 * M, SCHEDULE, 1, 0, 0, 0.5, 0.25),
            (1, 0, 8 * M, FINISH, 1, 0, 0),
        ],
        *[(1, 1, 2 * M, SUBMIT, _, 0, 0), (1, 1, 2 * M, SCHEDULE, 1, 0, 0, 0.25)],
        *[
            (1, 1, 6 * M, SCHEDULE, 2, 0, 0, 0.25),
            (1, 1, AFTER_TRACE_US, KILL, 2, 0, 0),
        ],
        *[(2, 0, M, SUBMIT, _, 9, 3), (2, 0, 6 * M, SCHEDULE, 1, 9, 3, 0.125, 0.5)],
        *[(2, 0, 10 * M, EVICT, 1, 9, 3), (2, 0, 10 * M, FAIL, 1, 9, 3)],
    )
    | log(
        JOB_EVENTS,
        "job_id ts_us event_type user_name",
        *[
            (1, 5, SUBMIT, "bo"),
            (1, 5, SUBMIT, "Bo"),
            (1, M, SCHEDULE),
            (1, 9 * M, FINISH),
            (1, 9 * M, KILL),
        ],
        *[(3, 0, SUBMIT, "bo"), (3, 1, FAIL), (3, 2, SUBMIT)],
    )
    | log(MACHINE_EVENTS, f"{MACHINE_COLUMNS} cpu_capacity", (1, 0, ADD, 0.625))
    | log(TASK_USAGE, USAGE_COLUMNS, *USAGE_WINDOWS)
)


def pearson(points: list[tuple]) -> float | None:
    try:
        return correlation(
            [point[0] for point in points], [point[1] for point in points]
        )
    except StatisticsError:
        return None


def get_metric_pairs(a: str, b: str, excluded_job: int | None = None) -> list[tuple]:
    rows = [
        dict(zip(USAGE_COLUMNS.split(), row))
        for row in USAGE_WINDOWS
        if row[0] != excluded_job
    ]
    return [(row.get(a), row.get(b)) for row in rows]


def zero_filled_correlation(
    a: str, b: str, excluded_job: int | None = None
) -> float | None:
    return pearson([(x or 0, y or 0) for x, y in get_metric_pairs(a, b, excluded_job)])


def correlation_matrix() -> list[tuple]:
    pairs = combinations(
        "assigned_mem cpi mai max_cpu max_mem mean_cpu mean_disk_time total_cache".split(),
        2,
    )
    non_null_points = {
        pair: [point for point in get_metric_pairs(*pair) if None not in point]
        for pair in pairs
    }
    return [
        (*pair, len(points), pearson(points))
        for pair, points in non_null_points.items()
    ]


def jackknifed_correlation() -> tuple:
    estimate = zero_filled_correlation("mean_cpu", "assigned_mem")
    replicates = {
        job: zero_filled_correlation("mean_cpu", "assigned_mem", job)
        for job in (1, 2, 4)
    }
    values = replicates.values()
    std_error = math.sqrt(
        2 / 3 * sum((value - sum(values) / 3) ** 2 for value in values)
    )
    most_influential_job = max(
        replicates, key=lambda job: abs(replicates[job] - estimate)
    )
    return estimate, 3, std_error, min(values), max(values), most_influential_job


def expected_audit_rows(
    log_name: str, n_rows: int, **failure_counts: int
) -> list[tuple]:
    return [
        (log_name, rule, n_rows, count)
        for rule, count in {"repeated_row": 0, **failure_counts}.items()
    ]


MEANS = "mean_cpu:assigned_mem"
PEAKS = "max_cpu:max_mem"
REQUEST_USAGE_PAIRS = (
    "cpu_request:mean_cpu",
    "cpu_request:max_cpu",
    "mem_request:assigned_mem",
    "mem_request:max_mem",
)
LOW, HIGH = (10, 1, 0.1, 2, 1), (4, 1, 0.25, 1, 1)

WORKLOAD_EXPECTED = {
    "task_runs": [
        (1, 0, 1, 1, M, 3 * M, EVICT, 2 * M, M - 10),
        (1, 0, 2, 1, 5 * M, 8 * M, FINISH, 3 * M, 2 * M),
        (1, 1, 1, 1, 2 * M, 6 * M, SCHEDULE, 4 * M, 0),
        (1, 1, 2, 2, 6 * M, _, _, _, _),
        (2, 0, 1, 1, 6 * M, 10 * M, FAIL, 4 * M, 5 * M),
    ],
    "scheduling_delay": [
        (0, 3, M - 10 / 3, M - 10, 2 * M, 2 * M, 2 * M),
        (9, 1, *[5 * M] * 5),
    ],
    "priority_inversions": [
        (1, 0, M, 10, 0, 0, _),
        (1, 0, 5 * M, 3 * M, 0, 0, _),
        (1, 1, 2 * M, 2 * M, 0, 0, _),
        (2, 0, 6 * M, M, 9, 2, 0),
    ],
    "eviction_recovery": [(0, 1, 1, 1, 2 * M, 2 * M, 1), (9, 1, 0, 0, _, _, 0)],
    "eviction_survival": [(0, 2, 4, 1, 0.75), (3, 4, 1, 1, 0)],
    "eviction_rate_by_priority": [
        *[("both", 0, 0, *LOW), ("class", 0, _, *LOW), ("priority", _, 0, *LOW)],
        *[("both", 3, 9, *HIGH), ("class", 3, _, *HIGH), ("priority", _, 9, *HIGH)],
        ("all", _, _, 14, 2, 1 / 7, 3, 2),
    ],
    "task_queue_timeline": [(0, 0, 0), (5 * M, 1, 2), (10 * M, 0, 1)],
    "machine_overcommit": [(1, 2, 0.75, 0.75, 0.625, 2 * M), (2, 1, 0.25, 0, _, _)],
    "stream_task_state": [
        (1, 0, 10, 8 * M, FINISH, 1, "ended"),
        (1, 1, 2 * M, 6 * M, SCHEDULE, 2, "running"),
        (2, 0, M, 10 * M, FAIL, 1, "ended"),
    ],
    "stream_eviction_rate": [(0, 0, 9, 1, 1 / 9), (0, 3, 4, 1, 0.25)],
    "stream_eviction_context": [(2, 0, 1, 10 * M, 1, 0.125, _)],
    "task_transition_audit": [
        *[
            (_, SUBMIT, 3, 1, True),
            (SUBMIT, SCHEDULE, 4, 1, True),
            (SCHEDULE, SCHEDULE, 1, 0.2, False),
        ],
        *[
            (SCHEDULE, EVICT, 2, 0.4, True),
            (SCHEDULE, FINISH, 1, 0.2, True),
            (SCHEDULE, KILL, 1, 0.2, True),
        ],
        *[(EVICT, SUBMIT, 1, 0.5, True), (EVICT, FAIL, 1, 0.5, False)],
    ],
    "job_size_distribution": [(1, 1, 1, 1 / 3, 1, 1), (2, 1, 2, 2 / 3, 2, 2)],
    "job_spread_preview": [(1, 2, 3, 2), (2, 1, 2, 1)],
    "job_summary": [
        (1, "Bo", 5, M, 9 * M, KILL, 8 * M, 2, 1, 1, 0),
        (2, _, _, _, _, _, _, 1, 0, 1, 1),
        (3, "bo", 0, _, _, _, _, 0, 0, 0, 0),
    ],
    "job_rightsizing": [
        (1, 0.5, 0.25, 0.75, 0.5, 1.5, 2),
        (2, 0.125, 0.5, 0.125, _, 1, _),
        (4, _, _, 1, _, _, _),
    ],
    "usage_over_request": [(1, 3, 0, 1, 1, 2), (2, 1, 0, 0, 0, _), (4, 1, 1, 0, 0, _)],
    "wasted_cpu_by_outcome": [
        (outcome, 1, 1, used, used / 218)
        for outcome, used in [(EVICT, 90), (FINISH, 90.5), (FAIL, 37.5)]
    ],
    "user_resource_share": [
        ("Bo", 1, 180.5, 75.25, 180.5 / 218, 75.25 / 225.25),
        (_, 1, 37.5, 150, 37.5 / 218, 150 / 225.25),
    ],
    "top_jobs_by_day": [(0, 1, 1, 180.5, 180.5 / 218), (0, 2, 2, 37.5, 37.5 / 218)],
    "machine_utilization_hourly": [
        (1, 0, 2, 218 / 3600, 225.25 / 3600, 0.625, 218 / 3600 / 0.625)
    ],
    "requested_vs_used_hourly": [
        (0, 5 / 60, 218 / 3600, 3.25 / 60, 225.25 / 3600, 218 / 300, 225.25 / 195)
    ],
    "machine_load_peaks": [(1, SLOT, 2 * SLOT, 1, 0)],
    "eviction_rate_by_load": [(8, 1, 1, 1), (10, 1, 0, 0)],
    "eviction_load_correlation": [
        (4, 1, pearson([(0, 0.375), (0, 0.5), (1, 0.125)]), _)
    ],
    "cpi_by_colocation": [(1, 1, 1, 0.5), (2, 2, 3, math.sqrt(2))],
    "job_colocation": [(1, 2, 1, 1, 0.5)],
    "job_cotenancy": [(1, 2, 1, 0.5, 1), (2, 1, 1, 1, 1), (4, 1, 0, 0, 0)],
    "reconcile_runs_with_usage": [
        (1, 1, 1, 2 * M, 6 * M, "unmeasured"),
        (1, 1, 2, 6 * M, 11 * M, "unmeasured"),
        (2, 0, 1, 10 * M, 11 * M, "unexplained"),
    ],
    "cpu_memory_scatter": [
        *[(1, 0, MEANS, 0.5, 0.25), (2, 0, MEANS, 0.125, 0.5), (4, 0, MEANS, 1, _)],
        *[(1, 0, PEAKS, 1.25 / 3, 1 / 3), (2, 0, PEAKS, 0.125, _), (4, 0, PEAKS, _, _)],
    ],
    "cpu_memory_heatmap": [
        (MEANS, 50, 25, 1, 0.5),
        (MEANS, 12, 50, 1, 0.5),
        (PEAKS, 41, 33, 1, 1),
    ],
    "request_usage_scatter": [
        *(
            (1, 0, *point)
            for point in zip(
                REQUEST_USAGE_PAIRS,
                (0.5, 0.5, 0.25, 0.25),
                (0.5, 1.25 / 3, 0.25, 1 / 3),
            )
        ),
        *(
            (2, 0, *point)
            for point in zip(
                REQUEST_USAGE_PAIRS, (0.125, 0.125, 0.5, 0.5), (0.125, 0.125, 0.5, _)
            )
        ),
    ],
    "request_usage_correlation": [
        *((pair, 2, 1, 1) for pair in REQUEST_USAGE_PAIRS[:3]),
        (REQUEST_USAGE_PAIRS[3], 1, _, _),
    ],
    "usage_correlation_matrix": correlation_matrix(),
    "finding_uncertainty": [
        ("probability", 0, 0.1, 1, _, _, _, _),
        ("probability", 3, 0.25, 1, _, _, _, _),
        ("pct_of_jobs", _, 50, 2, 50, 0, 100, 1),
        ("pct_interrupted", _, 100, 2, 0, 100, 100, 1),
        ("corr_mean", _, *jackknifed_correlation()),
        ("corr_max", _, zero_filled_correlation("max_cpu", "max_mem"), 3, _, _, _, _),
    ],
    "store_usage_by_day": [(0, 5, 0, 3, M, 11 * M, 2.625)],
    "trace_quality_audit": [
        *expected_audit_rows(
            "machine_events", 1, unknown_event_type=0, after_trace=0, bad_capacity=0
        ),
        *expected_audit_rows("job_events", 8, unknown_event_type=0, after_trace=0),
        *expected_audit_rows(
            "task_events",
            14,
            unknown_event_type=0,
            after_trace=1,
            unknown_machine=2,
            unknown_job=4,
        ),
        *expected_audit_rows(
            "task_usage", 5, bad_window=1, unknown_machine=1, unknown_task=1
        ),
        *expected_audit_rows("machine_meta", 0),
    ],
}

# Job N is evicted from machine N, with a REMOVE or SCHEDULE event just inside or outside the matching time window.
# Job 5 has a null machine_id.
EVICTIONS = log(
    TASK_EVENTS,
    f"{TASK_COLUMNS} priority",
    *((job, 0, H, EVICT, _ if job == 5 else job, 5) for job in range(1, 8)),
    *[
        (20, 0, H + S, SCHEDULE, 2, 6),
        (30, 0, H + S + 1, SCHEDULE, 3, 6),
        (6, 0, H, SCHEDULE, 6, 6),
    ],
    *[
        (40, 0, H, SCHEDULE, 4, 5),
        (41, 0, H - 1, SCHEDULE, 4, 6),
        (8, 0, AFTER_TRACE_US, EVICT, 1, 5),
    ],
    *[
        (7, 0, H, SCHEDULE, 7, 6),
        (70, 0, H + 1, SCHEDULE, 7, 6),
        (7, 0, H + 2, SCHEDULE, 7, 6),
    ],
) | log(MACHINE_EVENTS, MACHINE_COLUMNS, (1, H + M, REMOVE), (2, H - M - 1, REMOVE))
EVICTION_CAUSES = {1: "machine_removed", 2: "preempted", 7: "preempted"}

# The last two lines are deliberately invalid: a carriage return after a number, and an unknown log name.
DELIVERY = lines(
    ("machine_events", "1,1,0,p,0.5,5e-1"),
    ("job_events", f'{AFTER_TRACE_US},,2,0, "é" ,1,,'),
    *[
        ("task_events", text)
        for text in ("1,,2,0,,0,,1,9,,,,", "01,,2,0,,0,,1,9,,,,", "3,,2,0,1,2,,1,9,,,,")
    ],
    ("task_usage", "0,5,2,0,1,0.5" + "," * 14),
    ("machine_meta", "m_1,7,,,+8,,"),
    ("machine_events", "1,1,0,p,0.5,0.5\r"),
    ("other", "x"),
) | log(
    TASK_EVENTS, f"{TASK_COLUMNS} priority scheduling_class", (2, 0, 1, SUBMIT, _, 9, 1)
)
SUBMITTED = (1, _, 2, 0, _, 0, _, 1, 9, _, _, _, _)
EVICTED = (3, _, 2, 0, 1, 2, _, 1, 9, _, _, _, _)
SHARD_SIZES = {
    "machine_events": (2, 34),
    "job_events": (1, 36),
    "task_events": (3, 59),
    "task_usage": (1, 28),
    "machine_meta": (1, 13),
    "other": (1, 2),
}
DELIVERY_EXPECTED = {
    "ingest_machine_events": [(1, 1, 0, "p", 0.5, 0.5)],
    "ingest_job_events": [(AFTER_TRACE_US, _, 2, 0, ' "é" ', 1, _, _)],
    "ingest_task_events": [SUBMITTED, SUBMITTED, EVICTED],
    "ingest_task_usage": [(0, 5, 2, 0, 1, 0.5, *[_] * 14)],
    "ingest_machine_meta": [("m_1", 7, _, _, 8, _, _)],
    "merge_task_event_delivery": [SUBMITTED, EVICTED],
    "quarantine_bad_lines": [
        (f"d/{name}/shard-00001-of-00002.csv", line_no, name, *rest)
        for name, line_no, *rest in [
            ("machine_events", 8, "1,1,0,p,0.5,0.5\r", 6, "bad_number", "mem_capacity"),
            ("other", 9, "x", 1, "unknown_log", _),
        ]
    ],
    "shard_inventory": [
        row
        for name, size in SHARD_SIZES.items()
        for row in [
            (f"d/{name}", 2, 0, "missing", 0, 0),
            (f"d/{name}", 2, 1, "present", *size),
        ]
    ],
    "stream_shard_ingest": [
        (f"d/{name}/shard-00001-of-00002.csv", name, *stats)
        for name, stats in zip(
            SHARD_SIZES,
            [
                (1, 1, 1, 1),
                (1, 0, AFTER_TRACE_US, AFTER_TRACE_US),
                (3, 0, 1, 3),
                (1, 0, 0, 0),
                (1, 0, 7, 7),
                (0, 1, _, _),
            ],
        )
    ],
    "trace_report": [
        *[
            ("cpu_capacity_histogram", 5, 1),
            ("capacity_loss", 1, 0),
            ("scheduling_class_distribution", 2, 2),
        ],
        *[
            ("eviction_rate_by_class", 2, 1 / 3),
            ("job_locality", 1, 0),
            ("requested_vs_used", 0, _),
        ],
        *[
            ("usage_by_event_count", 1, _),
            ("cpu_memory_correlation", 1, _),
            ("task_interruption_rate", 1, 100),
        ],
        ("machine_size_density", 100, 1),
    ],
    "delivery_impact_report": [
        *[
            ("cpu_capacity_histogram", 1, 5, 5, 0, 1),
            ("capacity_loss", 1, 1, 1, _, 0),
            ("job_locality", 1, 1, 1, 0, 0),
        ],
        *[
            ("scheduling_class_distribution", 2, 1, 2, 1, 2),
            ("eviction_rate_by_class", 2, 1, 2, 0, 0.5),
        ],
        *[
            ("requested_vs_used", 2, 0, 0, _, _),
            ("usage_by_event_count", 2, 0, 1, _, _),
        ],
        *[
            ("cpu_memory_correlation", 1, 1, 1, _, _),
            ("task_interruption_rate", 1, 1, 1, 0, 100),
        ],
        ("machine_size_density", 1, 0, 100, _, 1),
    ],
}

PICKED, PASSED_OVER = (
    select(range(99), key=lambda job: md5(str(job).encode()).hexdigest())
    for select in (min, max)
)

SCENARIOS = [
    (FLEET, FLEET_EXPECTED),
    (WORKLOAD, WORKLOAD_EXPECTED),
    (DELIVERY, DELIVERY_EXPECTED),
    (
        EVICTIONS,
        {
            "eviction_causes": [
                (n, 0, H, _ if n == 5 else n, 5, EVICTION_CAUSES.get(n, "other"))
                for n in range(1, 8)
            ],
            "preemption_cascades": [
                (2, 0, H, 20, 0, 1, 20, 0),
                (7, 0, H, 70, 0, 1, 70, 0),
            ],
        },
    ),
    (
        log(
            MACHINE_EVENTS,
            f"{MACHINE_COLUMNS} cpu_capacity",
            *[
                (1, DAY - 10, REMOVE),
                (1, 2 * DAY, ADD, 0.5),
                (2, 0, REMOVE),
                (2, 50, ADD, 1.0),
            ],
            *[(3, DAY, REMOVE), (3, DAY + 4, ADD)],
        ),
        {"capacity_loss_by_day": [(0, 1, 1, 10, 5), (1, 2, 2, DAY + 4, DAY / 2)]},
    ),
    (
        log(
            MACHINE_EVENTS,
            MACHINE_COLUMNS,
            *[(1, time, REMOVE) for time in (0, 1, M, 2 * M, AFTER_TRACE_US)],
            *[(2, time, REMOVE) for time in (M, 3 * M - 1, 3 * M, 4 * M)],
            *[(3, time, REMOVE) for time in (3 * M, 4 * M)],
            *[(4, time, REMOVE) for time in (0, M, M + 1, AFTER_TRACE_US)],
        ),
        {"shared_outage_groups": [(1, 1, 3, 1), (2, 1, 3, 2), (3, 1, 3, 1)]},
    ),
    (
        log(MACHINE_EVENTS, f"{MACHINE_COLUMNS} cpu_capacity", (1, 0, ADD, 0.5))
        | log(
            TASK_USAGE,
            USAGE_COLUMNS,
            *(
                (1, 0, 1, n * SLOT, (n + 1) * SLOT, cpu)
                for n, cpu in [(0, 0.75), (3, 0.75), (4, 0.375), (4, 0.125)]
            ),
        ),
        {"stream_overload_alerts": [(1, 2 * SLOT, 2, 0.75), (1, 3 * SLOT, 2, 0.75)]},
    ),
    (
        log(
            TASK_EVENTS,
            TASK_COLUMNS,
            *[
                (1, 0, 1, FAIL, 1),
                (1, 0, 2, FAIL),
                (1, 0, 3, FAIL, 2),
                (1, 0, 4, FAIL),
                (1, 0, 4, KILL),
            ],
            *[(1, 0, 5, FAIL), (1, 0, 6, FAIL), (1, 0, AFTER_TRACE_US, FAIL)],
            *[
                (2, 0, SLOT + 1, EVICT, 1),
                (2, 1, 2 * SLOT + 1, KILL, 1),
                (3, 0, 3 * SLOT + 2, FAIL, 1),
            ],
        ),
        {
            "crash_loops": [(1, 0, 1, 3, 3, 2, KILL)],
            "stream_interruption_bursts": [(1, 1, 2 * SLOT + 1, 3, 1, 2)],
        },
    ),
    (
        log(
            TASK_EVENTS,
            TASK_COLUMNS,
            *((1, index, 1, SCHEDULE, 1) for index in range(5)),
            *(
                (1, index, 1 + duration, FINISH)
                for index, duration in enumerate([10, 10, 10, 15, 16])
            ),
            *[(1, 5, 0, SCHEDULE, 1), (1, 5, 99, FINISH)],
        ),
        {"straggler_tasks": [(1, 4, 1, 16, 10, 1.6)]},
    ),
    (
        log(
            TASK_EVENTS,
            f"{TASK_COLUMNS} has_constraint",
            *[(1, 0, 10, SCHEDULE, 1, 1), (1, 0, 30, FAIL), (1, 2, 30, SCHEDULE, 1, 1)],
            *((1, 1, start, SCHEDULE, 1) for start in (0, 20, 24)),
            *[
                (1, 1, 10, KILL),
                (1, 1, 22, KILL),
                (1, 1, 26, FAIL),
                (2, 0, 1, SCHEDULE, 1, 1),
                (2, 0, 50, FAIL),
            ],
            *[
                (1, 3, 1, SCHEDULE, 2),
                (1, 3, 2, FAIL),
                (1, 3, 3, SCHEDULE, 2),
                (1, 3, 4, FINISH),
            ],
        ),
        {
            "placement_violations": [(1, 0, 10, 1, 1, 20)],
            "machine_excess_failures": [(1, 2, 2, 1, 1, 1.5), (2, 2, 1, 1, 2, 2 / 3)],
        },
    ),
    (
        log(
            JOB_EVENTS,
            "job_id ts_us event_type logical_job_name",
            *(
                (job, time, SUBMIT, "x")
                for job, time in enumerate([0, 100, 200, 305, 411, 511])
            ),
            *[(1, 150, SUBMIT, "x"), (9, 600, SUBMIT, "X")],
        ),
        {"recurring_jobs": [("x", 5, 100, 511, 100, 0.75)]},
    ),
    (
        log(
            MACHINE_META,
            "machine_id ts status cpu_count failure_domain_1 failure_domain_2 mem_size",
            *[("m_1", 0, "using ", 16, "z", "r", 50.0), ("m_1", 5, "USING", 32)],
            *[("m_1", 9, "USING"), ("m_1", 9, "REPAIR"), ("m_2", 0, " ", 96, "z")],
        ),
        {
            "machine_status_history": [
                ("m_1", 0, 9, "USING", 2),
                ("m_1", 9, _, "REPAIR", 1),
            ],
            "failure_domain_capacity": [
                *[
                    ("rack", "z", "r", 1, 32, 32, 50, 0.25),
                    ("rack", "z", _, 1, 96, 96, _, 0.75),
                ],
                *[
                    ("zone", "z", _, 2, 128, 64, 50, 1),
                    ("all", _, _, 2, 128, 64, 50, 1),
                ],
            ],
        },
    ),
    (
        log(
            TASK_USAGE,
            USAGE_COLUMNS,
            *[
                (1, 0, 1, 0, 200 * S, 0.2),
                (1, 0, 1, 100 * S, 400 * S, 0.6, 0.4),
                (1, 0, 1, 4 * SLOT, 5 * SLOT, 0.3),
            ],
            *[(1, 0, 1, 8 * SLOT, 8 * SLOT + 1), (1, 0, 1, 7 * SLOT, 6 * SLOT, 9.0)],
        ),
        {
            "task_usage_series": [
                *[
                    (1, 0, 1, 0, SLOT, 0.4, 0.4),
                    (1, 0, 1, 1, 100 * S, 0.6, 0.4),
                    (1, 0, 1, 2, 0, 0.5, _),
                ],
                *[
                    (1, 0, 1, 3, 0, 0.4, _),
                    (1, 0, 1, 4, SLOT, 0.3, _),
                    (1, 0, 1, 8, 1, _, _),
                ],
            ]
        },
    ),
    (
        log(
            TASK_EVENTS,
            TASK_COLUMNS,
            (PICKED, 0, 1, SUBMIT),
            (PICKED, 0, AFTER_TRACE_US, KILL, 1),
            (PASSED_OVER, 0, 1, KILL, 2),
        )
        | log(MACHINE_EVENTS, MACHINE_COLUMNS, (1, 0, ADD), (1, 0, ADD), (2, 0, ADD)),
        {
            "extract_subtrace": [
                ("task_events", PICKED, 2, 1, AFTER_TRACE_US),
                ("machine_events", 1, 2, 0, 0),
            ]
        },
    ),
]

CASES = {
    name: (tables, rows)
    for tables, expected in SCENARIOS
    for name, rows in expected.items()
}


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory) -> dict[str, Future]:
    """Run the selected queries concurrently, since each small query leaves most cores idle."""
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    ]
    trace_dirs = {
        name: write_trace(
            tmp_path_factory.mktemp("edge"), make_empty_trace() | CASES[name][0]
        )
        for name in names
    }
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(
                lambda query: collect_rows(catalog()[query](spark, trace_dirs[query])),
                name,
            )
            for name in names
        }


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_computed_result(results, name):
    assert_rows_equal(results[name].result(), CASES[name][1])
