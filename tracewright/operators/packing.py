"""First-fit decreasing bin packing for two resources, computed on distinct sizes instead of individual items.

First fit is sequential, but identical items and identical bins are interchangeable. Spark counts each size,
one task per problem allocates item counts to runs of consecutive bins, and Spark expands those allocations by
joining on rank. The task holds one entry per distinct size, regardless of the number of items and bins.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, isnotnull, sequence

from tracewright.functions.statistics import TOLERANCE
from tracewright.operators.frames import union_by_name
from tracewright.operators.groups import groups_of
from tracewright.operators.ordered import with_window_columns, running_count
from tracewright.session import distribute_package
from tracewright.sources.scratch import materialize

_SIZE_COLUMNS = ["cpu", "mem"]
_ALLOCATION_COLUMNS = ["first_item", "first_bin", "n_bins", "items_per_bin"]


def first_fit_decreasing(
    items: DataFrame, bins: DataFrame, item_keys: Sequence[str]
) -> DataFrame:
    """Assign items (problem, cpu, mem, item_keys...) to bins (problem, cpu, mem, bin_id), adding `bin_id`.

    Items and bins are sorted by cpu and mem descending, then by id. Each item goes to the first bin in
    its problem with enough free capacity; bin_id is null if there is none.
    """
    distribute_package(items.sparkSession)
    items = _rank_by_size(items, item_keys, "item")
    bins = _rank_by_size(bins, ["bin_id"], "bin")
    sizes = (
        union_by_name(items, bins)
        .groupBy("problem", isnotnull("bin").alias("is_bin"), *_SIZE_COLUMNS)
        .count()
    )
    schema = ", ".join(f"{name} long" for name in [*_ALLOCATION_COLUMNS, "problem"])
    allocations = sizes.groupBy("problem").applyInPandas(_solve_packing_problem, schema)

    items_per_bin = col("items_per_bin")
    first_item = col("first_item") + (col("bin") - col("first_bin")) * items_per_bin
    used_bins = allocations.withColumn(
        "bin", explode(sequence("first_bin", col("first_bin") + col("n_bins") - 1))
    )
    assignments = used_bins.join(bins, ["problem", "bin"])
    assignments = assignments.select(
        "problem",
        "bin_id",
        explode(sequence(first_item, first_item + items_per_bin - 1)).alias("item"),
    )
    return items.join(assignments, ["problem", "item"], "left").drop("item")


def _rank_by_size(df: DataFrame, id_cols: Sequence[str], rank_col: str) -> DataFrame:
    order = [*(-col(size_col) for size_col in _SIZE_COLUMNS), *id_cols]
    materialized = materialize(df)
    return materialize(
        with_window_columns(
            materialized,
            groups_of(materialized, "problem"),
            order,
            **{rank_col: running_count()},
        )
    )


def _solve_packing_problem(sizes: pd.DataFrame) -> pd.DataFrame:
    ordered = sizes.sort_values(_SIZE_COLUMNS, ascending=False)
    allocations = pd.DataFrame(
        _allocate_items(ordered[~ordered.is_bin], ordered[ordered.is_bin]),
        columns=_ALLOCATION_COLUMNS,
        dtype=np.int64,
    )
    return allocations.assign(problem=sizes.problem.iloc[0])


def _allocate_items(
    items: pd.DataFrame, bins: pd.DataFrame
) -> Iterator[tuple[int, int, int, int]]:
    """Yield allocations to runs of bins with equal free capacity, splitting a run if only its first bins get items."""
    free_capacity = bins[_SIZE_COLUMNS].to_numpy(copy=True)
    run_bounds = np.cumsum([1, *bins["count"]])
    next_item = 1
    for demand, n_remaining in zip(items[_SIZE_COLUMNS].to_numpy(), items["count"]):
        while (
            n_remaining
            and (fits := (demand <= free_capacity + TOLERANCE).all(axis=1)).any()
        ):
            run = fits.argmax()
            items_per_bin = int(
                ((free_capacity[run] + TOLERANCE)[demand > 0] / demand[demand > 0]).min(
                    initial=n_remaining
                )
            )
            n_bins = min(
                run_bounds[run + 1] - run_bounds[run], n_remaining // items_per_bin
            )
            yield next_item, run_bounds[run], n_bins, items_per_bin
            if run_bounds[run] + n_bins < run_bounds[run + 1]:
                run_bounds = np.insert(run_bounds, run + 1, run_bounds[run] + n_bins)
                free_capacity = np.insert(
                    free_capacity, run, free_capacity[run], axis=0
                )
            free_capacity[run] -= items_per_bin * demand
            next_item = next_item + n_bins * items_per_bin
            n_remaining = n_remaining - n_bins * items_per_bin
        next_item += n_remaining
