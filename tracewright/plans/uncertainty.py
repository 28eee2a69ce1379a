"""Jackknife estimates of how sensitive the main metrics are to individual jobs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count_if,
    covar_pop,
    explode,
    inline,
    least,
    lit,
    max_by,
    min_by,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tracewright.functions.events import is_event
from tracewright.operators.frames import make_struct, union_by_name
from tracewright.operators.jackknife import (
    summarize_replicates,
    leave_one_out,
    with_overall_aggregates,
)
from tracewright.plans.placement import job_shapes
from tracewright.trace import EVICT, INTERRUPTION_EVENTS, TASK_KEY_COLUMNS

_CORRELATIONS = {
    "corr_mean": ("mean_cpu", "assigned_mem"),
    "corr_max": ("max_cpu", "max_mem"),
}
_REQUIRED_METRICS = ("pct_of_jobs", "pct_interrupted", *_CORRELATIONS)


def finding_uncertainty(task_events: DataFrame, task_usage: DataFrame) -> DataFrame:
    """Compute jackknife standard errors for the eviction, locality, interruption and resource usage metrics.

    Rows within a job are strongly dependent, so each replicate leaves out a whole job. top_job_id is the
    job whose removal changes a metric the most, with ties broken by lowest ID.
    """
    ratio_replicates = leave_one_out(
        _ratio_partial_sums(task_events),
        lambda sums: try_divide(sums["part"], sums["whole"]),
    )
    summary = summarize_replicates(
        union_by_name(
            ratio_replicates,
            leave_one_out(_moment_partial_sums(task_usage), _correlation),
        )
    )
    required_metrics = task_events.sparkSession.range(1).select(
        explode(array(*map(_metric_key, _REQUIRED_METRICS))).alias("figure")
    )
    return summary.join(required_metrics, "figure", "full").select(
        "figure.*",
        "estimate",
        zeroifnull("n_units").alias("n_jobs"),
        "std_error",
        "lowest",
        "highest",
        col("top_unit").alias("top_job_id"),
    )


def _metric_key(name: str, scheduling_class: Column | None = None) -> Column:
    return make_struct(figure=name, scheduling_class=lit(scheduling_class).cast("int"))


def _ratio_partial_sums(task_events: DataFrame) -> DataFrame:
    """Compute each job's contribution to the numerator and denominator of each ratio metric."""
    by_class = task_events.groupBy(
        _metric_key("probability", col("scheduling_class")), "job_id"
    )
    evictions = by_class.agg(count_if(is_event(EVICT)), F.count("*"))
    is_spread = (col("multi_task") & col("multi_machine")).cast("long")
    locality = job_shapes(task_events).select(
        _metric_key("pct_of_jobs"), "job_id", 100 * is_spread, lit(1)
    )
    tasks = task_events.groupBy(*TASK_KEY_COLUMNS).agg(
        bool_or(is_event(*INTERRUPTION_EVENTS)).alias("interrupted")
    )
    interruptions = tasks.groupBy("job_id").agg(
        (100 * count_if("interrupted")), F.count("*")
    )
    partial_sums = (
        evictions,
        locality,
        interruptions.select(_metric_key("pct_interrupted"), "*"),
    )
    return union_by_name(
        *(df.toDF("figure", "unit", "part", "whole") for df in partial_sums)
    )


def _moment_partial_sums(task_usage: DataFrame) -> DataFrame:
    """Compute per-job moment sums, centered on the overall means to avoid catastrophic cancellation.

    Zero variance in a replicate must be detected exactly. Every replicate retains the first or the last job,
    so a variable is constant when all remaining jobs match the reference value from one of those two.
    """

    def build_moments(name: str, x: Column, y: Column) -> Column:
        axis_stats = {
            axis: make_struct(
                mean=avg(value),
                variance=var_pop(value),
                low=F.min(value),
                high=F.max(value),
            )
            for axis, value in (("x", x), ("y", y))
        }
        return make_struct(
            figure=_metric_key(name),
            n=F.count("*"),
            covariance=covar_pop(x, y),
            **axis_stats,
        )

    pair_moments = array(
        *(
            build_moments(name, *map(zeroifnull, columns))
            for name, columns in _CORRELATIONS.items()
        )
    )
    job_moments = (
        task_usage.groupBy(col("job_id").alias("unit"))
        .agg(pair_moments.alias("pairs"))
        .select("unit", inline("pairs"))
    )

    n, overall_aggs, offsets, sums = col("n"), {}, {}, {}
    for axis in "xy":
        job_stats = col(axis)
        overall_stats = col("overall")[axis]
        reference_values = {
            "first": min_by(job_stats["low"], "unit"),
            "last": max_by(job_stats["low"], "unit"),
        }
        overall_aggs[axis] = make_struct(
            mean=F.sum(n * job_stats["mean"]) / F.sum(n), **reference_values
        )
        offsets[axis] = job_stats["mean"] - overall_stats["mean"]
        sums |= {
            axis: n * offsets[axis],
            axis * 2: n * (job_stats["variance"] + offsets[axis] ** 2),
        }
        for reference in reference_values:
            differs = (job_stats["low"] != overall_stats[reference]) | (
                job_stats["high"] != overall_stats[reference]
            )
            sums[f"{axis}_unlike_{reference}"] = differs.cast("int")
    sums["xy"] = n * (col("covariance") + offsets["x"] * offsets["y"])
    named_sums = (value.alias(name) for name, value in sums.items())
    return with_overall_aggregates(job_moments, **overall_aggs).select(
        "figure", "unit", n, *named_sums
    )


def _correlation(sums: Mapping[str, Column]) -> Column:
    def compute_comoment(left: str, right: str) -> Column:
        return sums[left + right] - try_divide(sums[left] * sums[right], sums["n"])

    both_vary = least(*(count for name, count in sums.items() if "unlike" in name)) > 0
    return when(
        both_vary,
        try_divide(
            compute_comoment("x", "y"),
            sqrt(compute_comoment("x", "x") * compute_comoment("y", "y")),
        ),
    )
