"""Trace timestamp arithmetic. Uses 64-bit integers because doubles lose microsecond precision."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, least, lit, pmod

from tracewright.trace import AFTER_TRACE_US, BEFORE_TRACE_US


def period_index(timestamp: Column | str, length: int) -> Column:
    """Return the index of the fixed-length period containing a non-negative timestamp."""
    return call_function("div", timestamp, lit(length))


def ceil_period_index(timestamp: Column | str, step: int) -> Column:
    """Return the index of the first multiple of `step` at or after a non-negative timestamp."""
    return period_index(timestamp, step) + (pmod(timestamp, lit(step)) > 0).cast("long")


def add_duration(timestamp: Column | str, duration_us: int) -> Column:
    """Add a duration to a timestamp, capping the result at the `AFTER_TRACE_US` sentinel."""
    return least(timestamp, lit(AFTER_TRACE_US - duration_us)) + duration_us


def before_trace_end() -> Column:
    """Return true for events whose timestamp is below the `AFTER_TRACE_US` sentinel."""
    return col("ts_us") < AFTER_TRACE_US


def during_trace() -> Column:
    """Return true for events with an observed (non-sentinel) timestamp, usable for computing durations."""
    return (col("ts_us") > BEFORE_TRACE_US) & before_trace_end()
