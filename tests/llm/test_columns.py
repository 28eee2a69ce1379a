"""Tests for bounded sampling of tables with many duplicate values."""

from tracewright.llm.columns import bounded_sample


def test_duplicates_do_not_reduce_sample_size(spark):
    df = spark.range(200_000)
    sample_df = bounded_sample(df.selectExpr("id % 20 AS value"), 50)
    assert sorted(row.value for row in sample_df.collect()) == list(range(20))
    assert (
        bounded_sample(df.selectExpr("id % 1000 AS value"), 50).distinct().count() == 50
    )
