"""Predict a value from hierarchical group means with backoff.

This suits high-cardinality features such as users and programs, where one coefficient per value would
not fit in memory. The fitted model is a single table of group sums, and prediction takes one join per level.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    explode,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
    zeroifnull,
)

from tracewright.operators.groups import groups_of
from tracewright.sources.scratch import materialize_with_metrics


@dataclass(frozen=True)
class BackoffMeans:
    """Group means from coarse to fine, each shrunk towards the previous level's estimate.

    That estimate acts as a prior with a pseudo-count of `prior_rows`. Large groups are dominated
    by their own mean, while unseen groups and null keys fall back to the coarser level.
    """

    overall: dict[str, float]
    levels: Sequence[Sequence[str]]
    sums: DataFrame
    prior_rows: float

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        targets: Sequence[str],
        levels: Sequence[Sequence[str]],
        prior_rows: float = 0.5,
    ) -> "BackoffMeans":
        """Fit the model on rows whose targets must all be non-null. If the input is empty, every estimate is 0."""
        keys = explode(
            array(*(when(_has_no_nulls(level), _level_key(level)) for level in levels))
        ).alias("_key")
        totals = [
            count("*").alias("_n"),
            *(F.sum(name).alias(f"_sum_{name}") for name in targets),
        ]
        # Each row is counted once per level, so aggregating across all levels gives the global means.
        means = {
            name: zeroifnull(F.sum(f"_sum_{name}") / F.sum("_n")) for name in targets
        }
        sums, overall = materialize_with_metrics(
            train_df.select(keys, *targets).groupBy("_key").agg(*totals), **means
        )
        return cls(overall, levels, sums, prior_rows)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `expected_TARGET` for each target."""
        estimates = df.withColumns(
            {f"expected_{name}": lit(mean) for name, mean in self.overall.items()}
        )
        columns = estimates.columns
        weight = zeroifnull("_n") + self.prior_rows
        smoothed_means = {
            f"expected_{name}": (
                zeroifnull(f"_sum_{name}") + self.prior_rows * col(f"expected_{name}")
            )
            / weight
            for name in self.overall
        }
        groups = groups_of(
            df.select(explode(array(*map(_level_key, self.levels))).alias("_key")),
            "_key",
        )
        for level in self.levels:
            joined = groups.lookup(
                estimates.withColumn("_key", _level_key(level)), self.sums, "left"
            )
            estimates = joined.withColumns(smoothed_means).select(columns)
        return estimates


def _level_key(level: Sequence[str]) -> Column:
    """Encode a level's column names and values as a JSON key, so rows with nulls are partitioned like any group."""
    return to_json(struct(*level), {"ignoreNullFields": "false"})


def _has_no_nulls(level: Sequence[str]) -> Column:
    return array_min(array(*map(isnotnull, level)))
