"""Where the event log and the usage log disagree."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from tracewright.operators.frames import union_by_name
from tracewright.operators.groups import Groups, groups_of
from tracewright.operators.intervals import intervals_to_deltas
from tracewright.operators.ordered import (
    next_non_null,
    with_window_columns,
    previous_non_null,
    running_sum,
)
from tracewright.plans.lifecycle import build_runs
from tracewright.trace import SECOND_US, TASK_KEY_COLUMNS

_AGREED = "agreed"


def reconcile_runs_with_usage(
    task_events: DataFrame, task_usage: DataFrame, slack_us: int = SECOND_US
) -> DataFrame:
    """Unbroken stretches longer than `slack_us` in which only one of the logs has a task on a machine.

    The kind is 'unmeasured' where it ran without a usage window, and 'unexplained' where it was measured
    without running. A run that never ends lasts as long as the usage log. Runs are not paired with
    windows: one sweep over their ends counts how many of each are open.
    """
    series = groups_of([task_events, task_usage], *TASK_KEY_COLUMNS).subdivided(
        "machine_id"
    )
    has_length = col("end_us") > col("start_us")
    last_measured = task_usage.agg(F.max("end_us")).scalar()
    placed = build_runs(task_events, "machine_id").withColumn(
        "end_us", coalesce("end_us", last_measured)
    )
    span = (*series.keys, "start_us", "end_us")
    spans = union_by_name(
        placed.filter(isnotnull("machine_id") & has_length).select(
            *span, lit(True).alias("is_run")
        ),
        task_usage.filter(has_length).select(*span, lit(False).alias("is_run")),
    )
    reported = (col("kind") != _AGREED) & (col("to_us") - col("from_us") > slack_us)
    return series.run_chain(spans, _merge_contiguous_spans).filter(reported)


def _merge_contiguous_spans(spans: DataFrame, series: Groups) -> DataFrame:
    """The maximal stretches of one kind in each series, agreed ones included."""
    # A task may buffer all that it shuffles, so a span becomes its two ends only after it has been gathered.
    counts = {
        "n_runs": col("is_run").cast("int"),
        "n_windows": (~col("is_run")).cast("int"),
    }
    changes = intervals_to_deltas(spans, series.keys, **counts)
    moments = changes.groupBy(*series.keys, "at_us").agg(
        *(F.sum(name).alias(name) for name in counts)
    )
    levels = with_window_columns(
        moments, series, ["at_us"], **{name: running_sum(name) for name in counts}
    )

    running, measured = (col(name) > 0 for name in counts)
    kind = (
        when(running == measured, _AGREED)
        .when(running, "unmeasured")
        .otherwise("unexplained")
    )
    kinds = with_window_columns(
        levels.withColumn("kind", kind),
        series,
        ["at_us"],
        before=previous_non_null("kind"),
    )
    turns = kinds.filter(~col("kind").eqNullSafe(col("before")))
    turns = with_window_columns(turns, series, ["at_us"], to_us=next_non_null("at_us"))
    return turns.select(*series.keys, col("at_us").alias("from_us"), "to_us", "kind")
