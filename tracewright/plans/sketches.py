"""Approximate metrics from mergeable sketches, using a single scan and shuffling only the sketches.

Sketches are merged in two stages, first within a fixed number of salt buckets and then across them, so
that no Spark task has to merge a sketch from every input split.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    xxhash64,
)

from tracewright.functions.time import period_index
from tracewright.operators.frames import explode_records, make_struct
from tracewright.plans.usage import PROFILE_MEASURES
from tracewright.trace import DAY_US, TASK_KEY_COLUMNS

_NUM_SALT_BUCKETS = 256

# Sketch sizes and the resulting error bounds.
_QUANTILE_SKETCH_SIZE = 8192  # rank error within 0.04% at 99% confidence
_DISTINCT_SKETCH_BITS = 15  # distinct counts with a standard error of 0.6%
_TRACKED_ITEMS_FACTOR = (
    50  # count error guaranteed to be below a tenth of the requested share
)


def approx_usage_quantiles(
    task_usage: DataFrame,
    measures: Sequence[str] = PROFILE_MEASURES,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate daily percentiles of each measure with KLL sketches. Rows with a null day cover the whole trace."""
    sketches = (
        make_struct(
            measure=name,
            n=count(name),
            sketch=kll_sketch_agg_double(name, _QUANTILE_SKETCH_SIZE),
        )
        for name in measures
    )
    merged = (
        task_usage.select(_day(), _salt_bucket(), *measures)
        .groupBy("day", "fan")
        .agg(array(*sketches).alias("sketches"))
        .select("day", inline("sketches"))
        .filter(col("n") > 0)
        .groupingSets([["day", "measure"], ["measure"]], "day", "measure")
        .agg(
            F.sum("n").alias("n_values"),
            kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    estimates = (
        make_struct(
            pct=pct, estimate=kll_sketch_get_quantile_double("sketch", lit(pct / 100))
        )
        for pct in percentiles
    )
    return merged.select("*", explode_records(*estimates)).select(
        "day", "measure", "pct", "n_values", "estimate"
    )


def approx_active_entities(task_usage: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct counts of tasks, jobs and machines with HyperLogLog sketches."""
    entity_keys = {
        "task": xxhash64(*TASK_KEY_COLUMNS),
        "job": col("job_id"),
        "machine": col("machine_id"),
    }
    sketches = (
        make_struct(entity=name, sketch=hll_sketch_agg(key, _DISTINCT_SKETCH_BITS))
        for name, key in entity_keys.items()
    )
    daily_sketches = (
        task_usage.select(_day(), _salt_bucket(), *TASK_KEY_COLUMNS, "machine_id")
        .groupBy("day", "fan")
        .agg(count("*").alias("n_rows"), array(*sketches).alias("sketches"))
        .select("day", "n_rows", inline("sketches"))
        .groupBy("day", "entity")
        .agg(F.sum("n_rows").alias("n_rows"), hll_union_agg("sketch").alias("sketch"))
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("entity").orderBy("day")
    )
    return daily_sketches.select(
        "day",
        "entity",
        "n_rows",
        hll_sketch_estimate("sketch").alias("n_day"),
        hll_sketch_estimate(cumulative_sketch).alias("n_so_far"),
    )


def approx_heavy_hitters(task_usage: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find jobs and machines with at least `min_share` of all usage rows, using frequent-item sketches.

    There are no false negatives. IDs slightly below `min_share` may be included, but none below half of it.
    """
    if not 0.0001 <= min_share <= 1:
        raise ValueError("min_share must lie between 0.0001 and 1")
    cutoff = 0.9 * min_share
    max_items_tracked = lit(math.ceil(_TRACKED_ITEMS_FACTOR / min_share))
    top_k = lit(math.ceil(2 / min_share))
    sketches = (
        make_struct(
            entity=name,
            sketch=call_function(
                "approx_top_k_accumulate", col(f"{name}_id"), max_items_tracked
            ),
        )
        for name in ("job", "machine")
    )
    merged = (
        task_usage.select(_salt_bucket(), "job_id", "machine_id")
        .groupBy("fan")
        .agg(count("*").alias("n_rows"), array(*sketches).alias("sketches"))
        .select("n_rows", inline("sketches"))
        .groupBy("entity")
        .agg(
            F.sum("n_rows").alias("total_rows"),
            call_function(
                "approx_top_k_combine", col("sketch"), max_items_tracked
            ).alias("sketch"),
        )
    )
    top_items = inline(
        call_function("approx_top_k_estimate", col("sketch"), top_k)
    ).alias("entity_id", "n_rows")
    return merged.select("entity", top_items, "total_rows").filter(
        col("n_rows") >= cutoff * col("total_rows")
    )


def _day() -> Column:
    return period_index("start_us", DAY_US).alias("day")


def _salt_bucket() -> Column:
    return (spark_partition_id() % _NUM_SALT_BUCKETS).alias("fan")
