"""Test the consolidation plan against a sequential first-fit bin-packing reference."""

from collections import defaultdict

import pytest

from tests.support import SQL, assert_rows_equal, connect_duckdb, make_log
from tracewright.plans.consolidation import consolidation_plan
from tracewright.queries import machines
from tracewright.sources.logs import MACHINE_EVENTS, TASK_EVENTS
from tracewright.trace import ADD, FINISH, HOUR_US, REMOVE, SCHEDULE

RUNNING_SQL = f"""
    SELECT at_us, r.job_id, r.task_index, coalesce(min(cpu_request), 0), coalesce(min(mem_request), 0)
    FROM ({SQL["task_runs"]}) r
    JOIN task_events e ON (e.job_id, e.task_index, e.ts_us, e.event_type) = (r.job_id, r.task_index, start_us, 1)
    JOIN ({SQL["fleet_capacity_timeline"]}) ON at_us >= start_us
    WHERE at_us < coalesce(end_us, (SELECT max(ts_us) FROM task_events WHERE ts_us < 9223372036854775807))
    GROUP BY ALL
    ORDER BY 4 DESC, 5 DESC, 2, 3
"""

ONLINE_SQL = f"""
    SELECT at_us, machine_id,
           coalesce(any_value(cpu_capacity ORDER BY ts_us DESC, cpu_capacity), 0),
           coalesce(any_value(mem_capacity ORDER BY ts_us DESC, mem_capacity), 0)
    FROM ({SQL["fleet_capacity_timeline"]})
    JOIN machine_events ON ts_us <= at_us
    GROUP BY ALL
    HAVING first(event_type ORDER BY ts_us DESC, event_type) FILTER (event_type IN (0, 1)) = 0
    ORDER BY 3 DESC, 4 DESC, 2
"""


@pytest.mark.parametrize("trace", ["sample", "tangled"])
def test_plan_matches_sequential_first_fit(spark, request, data_dir, tangled, trace):
    trace_dir = tangled if trace == "tangled" else str(data_dir / "sf0.01")
    if trace == "tangled":
        request.getfixturevalue("split_hot_groups")
    with connect_duckdb(trace_dir) as connection:
        running_tasks, online_machines = (
            connection.sql(query).fetchall() for query in (RUNNING_SQL, ONLINE_SQL)
        )

    remaining, expected = defaultdict(dict), []
    for at_us, machine, *capacities in online_machines:
        remaining[at_us][machine] = capacities
    for at_us, *task, cpu, mem in running_tasks:
        candidates = (
            machine_id
            for machine_id, free in remaining[at_us].items()
            if cpu <= free[0] + 1e-9 and mem <= free[1] + 1e-9
        )
        if (target := next(candidates, None)) is not None:
            remaining[at_us][target] = (
                remaining[at_us][target][0] - cpu,
                remaining[at_us][target][1] - mem,
            )
        expected.append((at_us, *task, cpu, mem, target))
    assert_rows_equal(machines.consolidation_plan(spark, trace_dir), expected)


def test_tasks_fill_exact_capacity_and_are_unassigned_after_machine_removal(spark):
    machine_rows = [
        (1, 0, ADD, 0.3, 1.0),
        (2, 0, ADD, 0.1, None),
        (1, HOUR_US, REMOVE, None, None),
    ]
    task_rows = [(1, index, 0, SCHEDULE, 0.1, 0.1) for index in range(4)] + [
        (2, 0, 0, SCHEDULE, 0.1, None)
    ]
    task_rows += [
        (1, index, HOUR_US + (index == 0), FINISH, None, None) for index in range(4)
    ]
    plan_df = consolidation_plan(
        make_log(
            spark,
            TASK_EVENTS,
            "job_id task_index ts_us event_type cpu_request mem_request",
            *task_rows,
        ),
        make_log(
            spark,
            MACHINE_EVENTS,
            "machine_id ts_us event_type cpu_capacity mem_capacity",
            *machine_rows,
        ),
    )
    expected_at_start = [
        (0, 1, 0, 1),
        (0, 1, 1, 1),
        (0, 1, 2, 1),
        (0, 1, 3, None),
        (0, 2, 0, 2),
    ]
    assert_rows_equal(
        plan_df.drop("cpu_request", "mem_request"),
        [*expected_at_start, (HOUR_US, 1, 0, None), (HOUR_US, 2, 0, 2)],
    )
