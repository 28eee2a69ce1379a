"""Tests for hot-group detection, salted joins, sliced windows and exact ranks against reference implementations."""

import random
import statistics
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from tests.support import assert_rows_equal, make_df, settings
from tracewright.operators import ordered, ranks
from tracewright.operators.groups import (
    MIN_HOT_ROWS_SETTING,
    groups_of,
    measure_join_groups,
)


def make_skewed_rows(seed: int) -> list[tuple]:
    """Generate (key, time, value) rows with one hot key, null keys and long runs of null values."""
    rng, rows = random.Random(seed), []
    for time in rng.sample(range(500), 500):
        value = None if 100 < time < 300 else rng.choice([None, time % 17])
        rows.append((rng.choice([1, 1, 1, None, rng.randrange(40)]), time, value))
    return rows


def test_only_groups_larger_than_a_partition_are_hot(spark, split_hot_groups):
    df = make_df(
        spark,
        "key long",
        [(1,)] * 200 + [(2,)] * 40 + [(None,)] * 200 + [(n,) for n in range(3, 400)],
    )
    groups = groups_of(df, "key")
    assert_rows_equal(df.where(groups.is_hot()).distinct(), [(1,)])
    assert not groups_of(df.where("key > 2"), "key").skewed


def test_join_skew_is_detected_from_output_cardinality(spark, split_hot_groups):
    df = make_df(spark, "key long", [(1,)] * 20 + [(n,) for n in range(2, 400)])
    assert not groups_of(df, "key").skewed
    assert measure_join_groups(df, df, "key").skewed


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, split_hot_groups, how):
    df = make_df(spark, "key long, time long, value long", make_skewed_rows(0))
    lookup_df = make_df(
        spark,
        "key long, label string",
        [(1, "a"), (1, "b"), (7, "c"), (None, "d"), (99, "e")],
    )
    groups = groups_of(df, "key")
    assert groups.skewed
    assert_rows_equal(
        groups.lookup(df, lookup_df, how), df.join(lookup_df, "key", how).collect()
    )


def test_window_columns_match_python_reference(spark, either_plan):
    data = make_skewed_rows(1)
    expected = []
    for _, group in groupby(
        sorted(data, key=lambda row: (str(row[0]), row[1])), key=lambda row: row[0]
    ):
        group = list(group)
        for index, row in enumerate(group):
            preceding, cumulative, following, all_values = (
                [value for _, _, value in frame if value is not None]
                for frame in (
                    group[:index],
                    group[: index + 1],
                    group[index + 1 :],
                    group,
                )
            )
            nearest_values = (
                [None, *preceding][-1],
                [None, *cumulative][-1],
                [*following, None][0],
            )
            aggregates = (
                sum(cumulative),
                index + 1,
                max(cumulative, default=None),
                sum(all_values) if all_values else None,
            )
            expected.append((*row, *nearest_values, *aggregates))

    df = make_df(spark, "key long, time long, value long", data)
    result = ordered.with_window_columns(
        df,
        groups_of(df, "key"),
        ["time"],
        a=ordered.previous_non_null("value"),
        b=ordered.forward_fill("value"),
        c=ordered.next_non_null("value"),
        d=ordered.running_sum("value"),
        e=ordered.running_count(),
        f=ordered.running_max("value"),
        g=ordered.group_sum("value"),
    )
    assert_rows_equal(result, expected)


def test_hot_group_of_duplicate_rows_is_split_across_partitions(spark):
    is_duplicate = col("id") % 3 == 0
    df = spark.range(60_000).select(
        when(is_duplicate, 0).otherwise(col("id")).alias("key"), lit(5).alias("time")
    )
    with settings(
        spark,
        {
            MIN_HOT_ROWS_SETTING: 1000,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        numbered_df = ordered.with_window_columns(
            df, groups_of(df, "key"), ["time"], n=ordered.running_count()
        )
        duplicates = (
            numbered_df.withColumn("task", spark_partition_id())
            .where("key = 0")
            .toPandas()
        )
    assert sorted(duplicates.n) == list(range(1, 20_001))
    assert duplicates.task.value_counts().max() < len(duplicates) / 4


def test_highly_compressed_single_key_table_is_split_with_default_settings(
    spark, tmp_path
):
    spark.range(300_000).select(
        lit(7).alias("machine_id"), lit(5).alias("ts_us")
    ).write.parquet(f"{tmp_path}/log")
    df = spark.read.parquet(f"{tmp_path}/log")
    numbered_df = ordered.with_window_columns(
        df, groups_of(df, "machine_id"), ["ts_us"], n=ordered.running_count()
    )
    partition_stats = numbered_df.groupBy(spark_partition_id()).agg(
        count("n").alias("n_rows"), F.sum("n").alias("total")
    )
    sizes, totals = zip(*partition_stats.select("n_rows", "total").collect())
    assert max(sizes) < 100_000 and sum(totals) == 300_000 * 300_001 // 2


def test_percentiles_and_medians_are_exact(spark, either_plan):
    data = [
        (key, value) for key, _, value in make_skewed_rows(2) if key is not None
    ] + [(77, None)]
    expected = []
    for key in {key for key, _ in data}:
        values = sorted(
            value for row_key, value in data if row_key == key and value is not None
        )
        percentiles = [
            values[-(-len(values) * per_mille // 1000) - 1] if values else None
            for per_mille in (70, 500, 999, 1000)
        ]
        expected.append(
            (key, *percentiles, statistics.median(values) if values else None)
        )

    df = make_df(spark, "key long, x long", data)
    distribution = ranks.cumulative_distribution(df, groups_of(df, "key"), "x")
    assert_rows_equal(
        distribution.groupBy("key").agg(
            *map(ranks.percentile, (7, 50, 99.9, 100)), ranks.median()
        ),
        expected,
    )


def test_tied_values_share_their_average_rank(spark):
    df = make_df(
        spark, "key long, x double", [(1, x) for x in (0.5, 0.1, 0.5, 0.9, 0.5, 0.9)]
    )
    distribution = ranks.cumulative_distribution(df, groups_of(df, "key"), "x")
    assert_rows_equal(
        distribution.select("value", ranks.average_rank()),
        [(0.1, 1), (0.5, 3), (0.9, 5.5)],
    )
