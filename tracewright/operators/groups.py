"""Detect hot groups, so that plans only incur the cost of skew handling when it is needed.

A single job, task or machine may account for a large fraction of a log. `groups_of` estimates group
sizes from a small sample of the key columns. The estimate only affects plan selection: every plan
reads all rows and produces the same result.
"""

import logging
import math
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tracewright.operators.frames import union_by_name
from tracewright.sources.scratch import materialize

_log = logging.getLogger(__name__)

# A group with fewer rows than this is never worth splitting.
MIN_HOT_ROWS_SETTING = "spark.tracewright.minHotGroupRows"
_DEFAULT_MIN_HOT_ROWS = 100_000

# Chained operators hold their sort buffers and hash tables in memory at once, at a few hundred bytes per row.
ROWS_PER_TASK_SETTING = "spark.tracewright.gatheredRowsPerTask"
_DEFAULT_ROWS_PER_TASK = 250_000

# Slices are a fraction of a shuffle partition, so that they are distributed evenly.
SLICES_PER_PARTITION = 4

_SAMPLED_ROWS_PER_HOT_GROUP = 100


def hot_group_partition_count(spark: SparkSession) -> int:
    """Return the partition count used to distribute hot groups. It also bounds the number of hot groups and slices."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def min_hot_rows(spark: SparkSession) -> int:
    """Return the session's row count threshold below which a group is never split."""
    return int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(_DEFAULT_MIN_HOT_ROWS)))


@dataclass(frozen=True)
class Groups:
    """Grouping keys and their skew statistics.

    A value of `measured_keys` is hot if it has more rows than an average shuffle partition. `hot` maps
    each hot value's hash to the number of slices it needs, a power of two. It therefore has fewer than
    `hot_group_partition_count` entries, regardless of input size. `n_rows` is the estimated total row
    count, or 0 for small inputs.
    """

    keys: tuple[str, ...]
    measured_keys: tuple[str, ...]
    hot: Mapping[int, int]
    n_rows: float = 0

    @property
    def skewed(self) -> bool:
        return bool(self.hot)

    def is_hot(self) -> Column:
        """Return a predicate matching rows in hot groups. When used as a filter, Spark pushes it down to the scans."""
        return self._hashes_to(self.hot)

    def subdivided(self, *extra_keys: str) -> "Groups":
        """Return a finer grouping with additional keys. A subgroup can only be hot if its parent group is."""
        return replace(self, keys=(*self.keys, *extra_keys))

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition by the keys, so that subsequent aggregations and windows that include them share one shuffle.

        Skewed input is returned unchanged, so that each step can partially aggregate before shuffling.
        Spark sizes partitions by compressed bytes and never adds more, regardless of downstream memory
        needs. For large inputs, the partition count therefore scales with the row count to bound task memory.
        """
        if self.skewed:
            return rows
        spark = rows.sparkSession
        n_partitions = math.ceil(
            self.n_rows
            / int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))
        )
        if n_partitions <= min(
            hot_group_partition_count(spark), spark.sparkContext.defaultParallelism
        ):
            return rows.repartition(*self.keys)
        return rows.repartition(n_partitions, *self.keys)

    def run_chain(
        self, rows: DataFrame, transform: Callable[[DataFrame, "Groups"], DataFrame]
    ) -> DataFrame:
        """Repartition with `gather`, then call `transform` with the rows and their grouping.

        `transform` must process each group independently. Hot groups are processed separately, so that
        the other groups still use a single shuffle and tasks of bounded size.
        """
        if not self.skewed:
            return transform(self.gather(rows), self)
        unskewed = replace(self, hot={})
        return union_by_name(
            unskewed.run_chain(rows.filter(~self.is_hot()), transform),
            transform(rows.filter(self.is_hot()), self),
        )

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize an expensive DataFrame if it is skewed, since hot and non-hot groups are read separately."""
        return materialize(rows) if self.skewed else rows

    def lookup(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join `lookup_df` to `rows` on the keys. Supports inner, left, semi and anti joins.

        Rows in hot groups are salted with a content hash, so the salt is deterministic across task
        retries. Only the lookup rows of hot groups are replicated for each salt value.
        """
        if not self.skewed:
            return rows.join(lookup_df, list(self.keys), how)
        n_salts = lit(1)
        for slice_count in set(self.hot.values()):
            has_slice_count = self._hashes_to(
                key_hash
                for key_hash, n_slices in self.hot.items()
                if n_slices == slice_count
            )
            n_salts = when(has_slice_count, slice_count).otherwise(n_salts)
        salted_df = rows.withColumn("_salt", pmod(F.hash(*rows.columns), n_salts))
        replicated_df = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), n_salts - 1))
        )
        return salted_df.join(replicated_df, [*self.keys, "_salt"], how).drop("_salt")

    def _hashes_to(self, hashes: Iterable[int]) -> Column:
        hash_literals = ", ".join(f"{key_hash}L" for key_hash in hashes)
        return expr(f"xxhash64({', '.join(self.measured_keys)}) IN ({hash_literals})")


def groups_of(rows: DataFrame | list[DataFrame], *keys: str) -> Groups:
    """Estimate the key distribution of one or more DataFrames from a sample.

    Pass the source logs, which are cheap to scan, and reuse the result for DataFrames derived
    from them. Rows with a null key are not counted.
    """
    dfs = rows if isinstance(rows, list) else [rows]
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_GROUP / min_hot_rows(dfs[0].sparkSession))
    sample = union_by_name(*(df.select(*keys) for df in dfs)).sample(fraction, seed=0)
    return _measure_group_sizes(sample, keys, weight=lit(1 / fraction))


def measure_join_groups(left: DataFrame, right: DataFrame, *keys: str) -> Groups:
    """Measure skew for a many-to-many join. Like `groups_of`, but a group's size is its join output row count."""
    tagged_df = union_by_name(
        left.select(*keys, lit(True).alias("_left")),
        right.select(*keys, lit(True).alias("_right")),
    )
    match_counts = tagged_df.groupBy(*keys).agg(
        (count("_left").cast("double") * count("_right")).alias("_matches")
    )
    return _measure_group_sizes(match_counts, keys, weight=col("_matches"))


def _measure_group_sizes(
    rows: DataFrame, keys: tuple[str, ...], weight: Column
) -> Groups:
    """Find hot groups in one Spark job that collects the largest groups and the total (the rollup's null-hash row)."""
    min_rows = min_hot_rows(rows.sparkSession)
    n_partitions = hot_group_partition_count(rows.sparkSession)
    hashed_df = rows.dropna(subset=keys).withColumn("_hash", xxhash64(*keys))
    sizes = hashed_df.rollup("_hash").agg(F.sum(weight).alias("size"))
    largest_groups = dict(
        sizes.filter(col("size") > min_rows)
        .orderBy(desc("size"))
        .limit(n_partitions + 1)
        .collect()
    )
    total_rows = largest_groups.pop(None, 0)
    hot_threshold = max(total_rows / n_partitions, min_rows)
    hot_groups = {
        key_hash: 2
        ** math.ceil(math.log2(n_rows * SLICES_PER_PARTITION / hot_threshold))
        for key_hash, n_rows in largest_groups.items()
        if n_rows > hot_threshold
    }
    if hot_groups:
        _log.info("splitting %d hot groups by %s", len(hot_groups), ", ".join(keys))
    return Groups(keys, keys, hot_groups, total_rows)
