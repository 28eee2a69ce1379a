"""Test the interval operators against a brute-force comparison of every interval with every point."""

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.support import assert_rows_equal, make_df, collect_rows
from tracewright.operators import intervals as operators
from tracewright.operators.groups import groups_of
from tracewright.operators.timeline import totals_over_time
from tracewright.trace import AFTER_TRACE_US

KEYS = st.sampled_from([1, 1, 1, 2, 3])
TIMES = st.one_of(
    st.integers(0, 40),
    st.integers(0, 40),
    st.sampled_from([2**32, AFTER_TRACE_US - 1, AFTER_TRACE_US]),
)
INTERVALS = st.lists(
    st.tuples(KEYS, TIMES, TIMES, st.none() | st.integers(0, 50)),
    min_size=60,
    unique=True,
)
POINTS = st.lists(st.tuples(KEYS, TIMES), min_size=40)

INTERVAL_COLUMNS = "key long, start_us long, end_us long, value long"
POINT_COLUMNS = "key long, ts_us long"


def make_interval_inputs(spark, intervals, points):
    intervals_df = make_df(spark, INTERVAL_COLUMNS, intervals)
    return (
        intervals_df,
        make_df(spark, POINT_COLUMNS, points),
        groups_of(intervals_df, "key"),
    )


@given(intervals=INTERVALS, points=POINTS)
def test_counts_points_inside_intervals(spark, either_plan, intervals, points):
    expected = []
    for key, start, end, value in intervals:
        matches = [
            time
            for point_key, time in points
            if point_key == key and start < time < end
        ]
        expected.append(
            (key, start, end, value, len(matches), sum(time % 2 for time in matches))
        )
    conditions = {"n": lit(True), "n_odd": col("ts_us") % 2 == 1}
    assert_rows_equal(
        operators.count_points_inside(
            *make_interval_inputs(spark, intervals, points), **conditions
        ),
        expected,
    )


@given(intervals=INTERVALS, points=POINTS)
def test_prefilter_keeps_all_intervals_containing_points(
    spark, either_plan, intervals, points
):
    points = points[:8]
    matches = {
        row
        for row in intervals
        if any(key == row[0] and row[1] < time < row[2] for key, time in points)
    }
    candidates = collect_rows(
        operators.prefilter_by_points(
            *make_interval_inputs(spark, intervals, points), cell_us=8
        )
    )
    assert matches <= set(candidates) <= set(intervals)
    assert len(candidates) == len(set(candidates))


def test_prefilter_drops_intervals_in_cells_without_points(spark):
    intervals = [
        (1, 0, 10, None),
        (1, 630, 640, None),
        (1, 640, 650, None),
        (1, 5, 15, None),
        (2, 0, 900, None),
    ]
    candidates_df = operators.prefilter_by_points(
        *make_interval_inputs(spark, intervals, [(1, 635)]), cell_us=10
    )
    assert_rows_equal(candidates_df, [(1, 630, 640, None), (1, 5, 15, None)])


@given(intervals=INTERVALS, points=POINTS)
def test_peaks_at_returns_max_of_containing_intervals(
    spark, either_plan, intervals, points
):
    expected = []
    for key, time in set(points):
        values = [
            value
            for interval_key, start, end, value in intervals
            if interval_key == key and start < time < end
        ]
        if values:
            expected.append(
                (
                    key,
                    time,
                    max((value for value in values if value is not None), default=None),
                )
            )
    intervals_df, points_df, groups = make_interval_inputs(spark, intervals, points)
    assert_rows_equal(
        operators.peaks_at(points_df, intervals_df, groups, "value"), expected
    )


@given(intervals=INTERVALS, points=POINTS)
def test_running_totals_count_active_intervals_and_distinct_members(
    spark, either_plan, intervals, points
):
    intervals = [
        (key, start, end, (value or 0) % 5)
        for key, start, end, value in intervals
        if start < end
    ]
    expected = []
    for key, time in points:
        members = [
            member
            for interval_key, start, end, member in intervals
            if interval_key == key and start <= time < end
        ]
        expected.append((key, time, len(members), len(set(members))))
    intervals_df, points_df, groups = make_interval_inputs(spark, intervals, points)
    deltas_df = operators.intervals_to_deltas(intervals_df, ["key", "value"], n=lit(1))
    deltas_df = operators.with_presence_deltas(
        deltas_df, groups.subdivided("value"), "n", "n_members"
    )
    assert_rows_equal(
        operators.running_totals_at(points_df, deltas_df, groups, "n", "n_members"),
        expected,
    )


@given(outer=INTERVALS, inner=INTERVALS)
def test_counts_nested_intervals(spark, either_plan, outer, inner):
    expected = [
        (
            key,
            start,
            end,
            value,
            sum(
                inner_key == key and start < inner_start and inner_end < end
                for inner_key, inner_start, inner_end, _ in inner
            ),
        )
        for key, start, end, value in outer
    ]
    outer, inner = (make_df(spark, INTERVAL_COLUMNS, rows) for rows in (outer, inner))
    assert_rows_equal(
        operators.count_nested_intervals(outer, inner, groups_of(inner, "key"), "n"),
        expected,
    )


def test_splits_intervals_at_period_boundaries(spark):
    intervals_df = make_df(
        spark, "start_us long, end_us long", [(5, 30), (10, 20), (7, 7), (30, 5)]
    )
    segments_df = operators.split_by_period(intervals_df, 10, "period")
    assert_rows_equal(
        segments_df, [(5, 30, 0, 5), (5, 30, 1, 10), (5, 30, 2, 10), (10, 20, 1, 10)]
    )


def test_forward_fills_totals_across_long_gaps(spark):
    states_df = make_df(
        spark,
        "id long, tick long, size long",
        [(1, 2, 10), (2, 1024, 5), (1, 3000, 1), (2, 9999, 7)],
    )
    totals_df = totals_over_time(states_df, ["id"], 10, 40_005, total=col("size"))
    expected_totals = [
        10 * (tick >= 2) + 5 * (tick >= 1024) - 9 * (tick >= 3000)
        for tick in range(4001)
    ]
    assert_rows_equal(totals_df, zip(range(0, 40_005, 10), expected_totals))
