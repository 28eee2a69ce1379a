"""Tests for histograms, correlations, fitted effects and sketches against NumPy and pandas."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.support import assert_rows_equal, make_df
from tracewright.operators.charts import density_histogram, histogram
from tracewright.operators.correlation import correlation_matrix
from tracewright.plans import sketches
from tracewright.queries import resources
from tracewright.trace import DAY_US


@pytest.fixture(params=["sample", "tangled"])
def trace(request, data_dir, tangled) -> str:
    return str(data_dir / "sf0.1") if request.param == "sample" else tangled


def load_usage(trace_dir: str) -> pd.DataFrame:
    usage = pd.read_parquet(f"{trace_dir}/task_usage.parquet")
    return usage.assign(day=usage.start_us // DAY_US)


def test_density_histogram_matches_numpy(spark):
    values = np.random.default_rng(0).lognormal(size=500)
    density, edges = np.histogram(values, bins=12, density=True)
    bins = density_histogram(
        make_df(spark, "x double", [(x,) for x in [*values, None]]), ["x"], bins=12
    )
    assert_rows_equal(
        bins.select("lo", "hi", "density"), zip(edges, edges[1:], density)
    )


@pytest.mark.parametrize("edges", [[], [1], [0, 0], [0, 2, 1]])
def test_histogram_rejects_invalid_bin_edges(spark, edges):
    with pytest.raises(ValueError):
        histogram(spark.range(1), "id", edges)


def test_correlation_is_numerically_stable_with_large_offset(spark):
    noise = np.random.default_rng(1).integers(0, 100, size=(300, 2)) / 8
    pdf = pd.DataFrame({"a": noise[:, 0], "b": noise.sum(axis=1)})
    df = make_df(
        spark, "a double, b double", [*(pdf + 1e9).itertuples(index=False), (None, 1e9)]
    )
    assert_rows_equal(
        correlation_matrix(df, ["a", "b"]), [("a", "b", 300, pdf.a.corr(pdf.b))]
    )


@pytest.mark.parametrize("skewed", [False, True])
def test_slowdown_factors_solve_the_normal_equations(
    spark, request, data_dir, tangled, skewed
):
    if skewed:
        request.getfixturevalue("split_hot_groups")
    trace_dir = tangled if skewed else str(data_dir / "sf0.01")
    usage = load_usage(trace_dir).query("cpi > 0")
    observed = (
        np.log(usage.cpi).groupby([usage.job_id, usage.machine_id]).mean().reset_index()
    )
    machine_dummies = pd.get_dummies(observed.machine_id)
    job_dummies = pd.get_dummies(observed.job_id)
    design_matrix = np.hstack([machine_dummies, job_dummies]).astype(float)
    regularized_gram = design_matrix.T @ design_matrix + np.eye(design_matrix.shape[1])
    effects = np.linalg.solve(
        regularized_gram, design_matrix.T @ (observed.cpi - observed.cpi.mean())
    )

    result = (
        resources.machine_slowdown_factors(spark, trace_dir)
        .toPandas()
        .set_index("machine_id")
        .sort_index()
    )
    assert result.n_jobs.to_dict() == machine_dummies.sum().to_dict()
    np.testing.assert_allclose(
        result.slowdown, np.exp(effects[: machine_dummies.shape[1]]), rtol=1e-8
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, trace):
    usage = load_usage(trace)
    result = resources.approx_usage_quantiles(spark, trace).collect()
    assert len(result) == (usage.day.nunique() + 1) * 4 * 3
    for row in result:
        values = (usage if row.day is None else usage[usage.day == row.day])[
            row.measure
        ].dropna()
        assert row.n_values == len(values)
        assert (values < row.estimate).mean() <= (row.pct + 0.1) / 100
        assert (values <= row.estimate).mean() >= (row.pct - 0.1) / 100


def test_approx_distinct_counts_are_within_five_percent(spark, trace):
    usage = load_usage(trace)
    entity_keys = {
        "task": ["job_id", "task_index"],
        "job": ["job_id"],
        "machine": ["machine_id"],
    }
    result = resources.approx_active_entities(spark, trace).collect()
    assert len(result) == usage.day.nunique() * 3
    for row in result:
        assert row.n_rows == (usage.day == row.day).sum()
        for estimate, day_mask in (
            (row.n_day, usage.day == row.day),
            (row.n_so_far, usage.day <= row.day),
        ):
            assert estimate == pytest.approx(
                len(usage[day_mask].drop_duplicates(entity_keys[row.entity])),
                rel=0.05,
                abs=2,
            )


def assert_heavy_hitters(result: pd.DataFrame, usage: pd.DataFrame) -> None:
    assert set(result.total_rows) == {len(usage)}
    for entity in ("job", "machine"):
        exact_shares = usage[f"{entity}_id"].value_counts(normalize=True)
        estimated_shares = result[result.entity == entity].set_index(
            "entity_id", verify_integrity=True
        ).n_rows / len(usage)
        assert (
            set(exact_shares.index[exact_shares >= 0.01])
            <= set(estimated_shares.index)
            <= set(exact_shares.index[exact_shares >= 0.005])
        )
        assert (
            (estimated_shares - exact_shares[estimated_shares.index]).abs() <= 0.001
        ).all()


def test_detects_heavy_hitters(spark, trace):
    assert_heavy_hitters(
        resources.approx_heavy_hitters(spark, trace).toPandas(), load_usage(trace)
    )


def test_detects_heavy_hitter_at_threshold_in_high_cardinality_data(spark):
    row_id = col("id")
    usage = spark.range(500_000).select(
        when(row_id < 5000, -1).otherwise(row_id).alias("job_id"),
        when(row_id % 100 == 0, -1)
        .when(row_id % 250 == 1, -2)
        .otherwise(row_id)
        .alias("machine_id"),
    )
    assert_heavy_hitters(
        sketches.approx_heavy_hitters(usage).toPandas(), usage.toPandas()
    )
