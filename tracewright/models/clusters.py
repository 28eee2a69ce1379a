"""Cluster tasks into workload types using k-means on their usage profiles.

Spark ML initializes k-means from a random sample that depends on the partitioning. This implementation
initializes from mean CPU quantile buckets, so it is deterministic and can only improve on that baseline.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    asinh,
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    rint,
    stddev_pop,
    when,
)

from tracewright.functions.statistics import varies
from tracewright.operators.frames import make_struct
from tracewright.plans.usage import PROFILE_MEASURES, task_usage_profile
from tracewright.sources.scratch import materialize

# Round means so that floating-point summation order cannot change the cluster assignments.
_DECIMALS = 9

# The coarse grid has 16 cells per axis, which widen towards the long upper tail.
_LOWEST_CELL, _HIGHEST_CELL = -4, 11

_SEEDING_STEPS = 100


def task_usage_clusters(
    task_usage: DataFrame,
    n_clusters: int = 5,
    max_unsettled: float = 0.02,
    max_steps: int = 100,
) -> DataFrame:
    """Assign a workload cluster_id to every task with a complete usage profile.

    The four mean usage features are standardized, and constant features are ignored. The algorithm
    converges when the fraction of tasks closer to another cluster's centroid than to their own is at
    most `max_unsettled`. Raises RuntimeError if it does not converge within `max_steps` iterations.
    """
    measure_cols = [f"avg_{name}" for name in PROFILE_MEASURES]
    profiles = materialize(task_usage_profile(task_usage).dropna())
    cpu_quantiles = percentile_approx(
        measure_cols[0], [i / n_clusters for i in range(1, n_clusters + 1)]
    )
    stats = profiles.agg(
        cpu_quantiles.alias("cuts"), *map(_mean_and_spread, measure_cols)
    ).first()
    scaled_features = {
        f"scaled_{name}": (col(name) - stats[name].mean) / stats[name].spread
        for name in measure_cols
        if stats[name]
    }
    if not scaled_features:
        return profiles.withColumn("cluster_id", lit(0))

    points = profiles.withColumns(scaled_features)
    feature_cols = list(scaled_features)
    cpu_bucket = sum(
        ((col(measure_cols[0]) > boundary).cast("int") for boundary in stats["cuts"]),
        lit(0),
    )
    assignment = _nearest_centroid(
        feature_cols,
        _fit_coarse_centroids(points, feature_cols, cpu_bucket, n_clusters),
    )
    centroids, _ = _update_centroids(points, feature_cols, assignment, assignment)
    for _ in range(max_steps):
        next_assignment = _nearest_centroid(feature_cols, centroids)
        centroids, reassigned_fraction = _update_centroids(
            points, feature_cols, next_assignment, assignment
        )
        if reassigned_fraction <= max_unsettled:
            return points.select(*profiles.columns, assignment.alias("cluster_id"))
        assignment = next_assignment
    raise RuntimeError(f"the clusters did not settle in {max_steps} steps")


def _round_to_precision(value: Column) -> Column:
    return rint(value * 10**_DECIMALS) / 10**_DECIMALS


def _mean_and_spread(name: str) -> Column:
    """Aggregate a column into a struct of its mean and standard deviation (`spread`), or null if it is constant."""
    return when(
        varies(_round_to_precision(col(name))),
        make_struct(mean=avg(name), spread=stddev_pop(name)),
    ).alias(name)


def _centroid(feature_cols: Sequence[str]) -> Column:
    return array(*(_round_to_precision(avg(name)) for name in feature_cols)).alias(
        "centre"
    )


def _nearest_centroid(
    feature_cols: Sequence[str], centroids: Sequence[Sequence[float]]
) -> Column:
    centroid_deltas = (
        [f"({name} - {coord!r}D)" for name, coord in zip(feature_cols, centroid)]
        for centroid in centroids
    )
    distances = array(
        *(
            expr(" + ".join(f"{delta} * {delta}" for delta in deltas))
            for deltas in centroid_deltas
        )
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _update_centroids(
    points: DataFrame, feature_cols: Sequence[str], assignment: Column, previous: Column
) -> tuple[list, float]:
    """Compute each cluster's centroid and the fraction of reassigned points in a single pass."""
    clusters = sorted(
        points.withColumns({"cluster_id": assignment, "before": previous})
        .groupBy("cluster_id")
        .agg(
            _centroid(feature_cols),
            count("*").alias("n"),
            count_if(col("cluster_id") != col("before")).alias("moved"),
        )
        .collect()
    )
    return [row.centre for row in clusters], sum(row.moved for row in clusters) / sum(
        row.n for row in clusters
    )


def _fit_coarse_centroids(
    points: DataFrame,
    feature_cols: Sequence[str],
    initial_assignment: Column,
    n_clusters: int,
) -> list:
    """Approximate the centroids by running weighted k-means on a fixed-size grid of point counts.

    Building the grid takes one pass. The many early iterations then reassign whole cells without
    rescanning the data. An empty cluster is reinitialized at the cell farthest from the other centroids.
    """
    bins = [
        least(greatest(floor(4 * asinh(name)), lit(_LOWEST_CELL)), lit(_HIGHEST_CELL))
        for name in feature_cols
    ]
    grid = points.groupBy(initial_assignment.alias("start"), *bins).agg(
        _centroid(feature_cols), count("*").alias("n")
    )
    labels, cells, weights = map(
        np.array, zip(*sorted(grid.select("start", "centre", "n").collect()))
    )

    def compute_squared_distances(centroids: list) -> np.ndarray:
        return ((cells[:, None, :] - np.array(centroids)) ** 2).sum(axis=2)

    for _ in range(_SEEDING_STEPS):
        centroids = [
            np.average(cells[labels == label], 0, weights[labels == label])
            for label in np.unique(labels)
        ]
        while len(centroids) < min(n_clusters, len(cells)):
            centroids.append(
                cells[compute_squared_distances(centroids).min(axis=1).argmax()]
            )
        labels, previous_labels = (
            compute_squared_distances(centroids).argmin(axis=1),
            labels,
        )
        if np.array_equal(labels, previous_labels):
            break
    return sorted(np.round(centroids, _DECIMALS).tolist())
