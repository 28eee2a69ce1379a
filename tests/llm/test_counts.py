"""Tests for key counting: exact totals and shuffle volume."""

from unittest.mock import Mock

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import rpad

from tests.support import assert_rows_equal, make_df
from tracewright.llm import counts
from tracewright.llm.batches import SLICE_BYTES
from tracewright.llm.counts import count_keys


def make_single_partition_slices(spark: SparkSession, n_slices: int) -> DataFrame:
    return spark.range(n_slices, numPartitions=1).select(
        rpad("id", SLICE_BYTES, " "), "id"
    )


def test_task_combines_repeated_keys_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(counts, "map_groups", Mock(wraps=counts.map_groups))
    counts_df = count_keys(
        make_single_partition_slices(spark, 6), lambda *_: np.arange(1_000_000) % 100
    )
    assert_rows_equal(counts_df, [(key, 60_000) for key in range(100)])
    assert counts.map_groups.call_args.args[0].count() == 1


def test_full_buffer_flushes_partial_counts_and_totals_stay_exact(spark, monkeypatch):
    def generate_keys(slice_id: int) -> np.ndarray:
        return np.random.default_rng(slice_id).integers(-600_000, 600_000, 300_000)

    monkeypatch.setattr(counts, "map_groups", Mock(wraps=counts.map_groups))
    counts_df = count_keys(
        make_single_partition_slices(spark, 7),
        lambda _, ids: generate_keys(ids[0].as_py()),
    )
    expected = np.unique(
        [generate_keys(slice_id) for slice_id in range(7)], return_counts=True
    )
    assert np.array_equal(counts_df.toArrow().sort_by("key").to_pandas().T, expected)
    run_shards = counts.map_groups.call_args.args[0].select("shard").collect()
    assert len(run_shards) > len(set(run_shards))


def test_rows_without_keys_produce_no_counts(spark):
    for rows in ([], [(None,), ("",), ("",)]):
        assert (
            count_keys(
                make_df(spark, "text string", rows), lambda _: np.zeros(0, np.int64)
            ).collect()
            == []
        )
