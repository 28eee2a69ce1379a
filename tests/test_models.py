"""Tests for model accuracy on holdout data, absence of data leakage, and edge cases."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when

from tests.support import assert_rows_equal, connect_duckdb, make_log
from tracewright.models.anomalies import machine_anomalies
from tracewright.models.clusters import task_usage_clusters
from tracewright.models.demand import forecast_cluster_demand
from tracewright.models.prediction import (
    predict_job_runtime,
    predict_task_eviction,
    predict_task_usage,
)
from tracewright.queries import learning
from tracewright.sources.logs import JOB_EVENTS, MACHINE_EVENTS, TASK_EVENTS, TASK_USAGE
from tracewright.sources.readers import read_log, read_logs
from tracewright.trace import EVICT, FAIL, FINISH, HOUR_US, SUBMIT, TASK_KEY_COLUMNS

TASKS_SQL = """
    SELECT *, submit_us > 0.75 * max(submit_us) OVER () AS is_later
    FROM (
        SELECT job_id, task_index, bool_or(event_type = 2) AS evicted,
               min(ts_us) FILTER (event_type = 0 AND ts_us < 9223372036854775807) AS submit_us
        FROM task_events
        GROUP BY ALL
    )
    LEFT JOIN (
        SELECT job_id, task_index, avg(mean_cpu) AS cpu, avg(assigned_mem) AS mem FROM task_usage GROUP BY ALL
    ) USING (job_id, task_index)
    WHERE submit_us IS NOT NULL
"""

JOBS_SQL = """
    SELECT job_id, finish_us - start_us AS runtime_us, start_us > 0.75 * max(start_us) OVER () AS is_later
    FROM (
        SELECT job_id, min(ts_us) FILTER (event_type = 1) AS start_us, min(ts_us) FILTER (event_type = 4) AS finish_us
        FROM job_events
        WHERE ts_us NOT IN (0, 9223372036854775807)
        GROUP BY ALL
    )
    WHERE finish_us > start_us
"""

HOURS_SQL = """
    SELECT start_us // 3600000000 AS hour, count(DISTINCT job_id) AS jobs,
           sum(mean_cpu * (end_us - start_us) / 3600000000) AS cpu
    FROM task_usage
    WHERE end_us > start_us
    GROUP BY ALL
"""


@pytest.fixture
def sample(data_dir) -> str:
    return str(data_dir / "sf0.1")


def run_sql(trace_dir: str, sql: str) -> pd.DataFrame:
    with connect_duckdb(trace_dir) as connection:
        return connection.sql(sql).df()


def train_test_split_by_time(
    trace_dir: str, sql: str
) -> tuple[pd.DataFrame, pd.DataFrame]:
    pdf = run_sql(trace_dir, sql)
    return pdf[~pdf.is_later], pdf[pdf.is_later]


def to_tuples(pdf: pd.DataFrame, *columns: str) -> list[tuple]:
    return list(pdf[list(columns)].itertuples(index=False, name=None))


def flag_held_out(df, predictions, keys):
    """Add a `held_out` column to `df` that flags rows whose keys appear in `predictions`."""
    return df.join(
        predictions.select(*keys, lit(True).alias("held_out")), list(keys), "left"
    )


def test_eviction_model_exceeds_auc_threshold(spark, sample):
    result = learning.predict_task_eviction(spark, sample).toPandas()
    _, holdout = train_test_split_by_time(sample, TASKS_SQL)
    assert_rows_equal(
        to_tuples(result, *TASK_KEY_COLUMNS, "evicted"),
        to_tuples(holdout, *TASK_KEY_COLUMNS, "evicted"),
    )
    assert result.score.between(0, 1).all()
    n_positive = result.evicted.sum()
    n_negative = (~result.evicted).sum()
    assert (
        result.score.rank()[result.evicted].mean() - (n_positive + 1) / 2
    ) / n_negative > 0.68


def test_usage_model_beats_mean_baseline(spark, sample):
    result = learning.predict_task_usage(spark, sample).toPandas()
    train, holdout = (
        split.dropna() for split in train_test_split_by_time(sample, TASKS_SQL)
    )
    assert_rows_equal(
        to_tuples(result, *TASK_KEY_COLUMNS, "avg_mean_cpu", "avg_assigned_mem"),
        to_tuples(holdout, *TASK_KEY_COLUMNS, "cpu", "mem"),
    )
    actual = result[["avg_mean_cpu", "avg_assigned_mem"]].to_numpy()
    error = np.abs(result[["predicted_cpu", "predicted_mem"]].to_numpy() - actual).sum()
    assert error < 0.5 * np.abs(train[["cpu", "mem"]].mean().to_numpy() - actual).sum()


def test_runtime_model_beats_geometric_mean_baseline(spark, sample):
    result = learning.predict_job_runtime(spark, sample).toPandas()
    train, holdout = train_test_split_by_time(sample, JOBS_SQL)
    assert_rows_equal(
        to_tuples(result, "job_id", "runtime_us"),
        to_tuples(holdout, "job_id", "runtime_us"),
    )
    baseline_error = np.abs(
        np.log(result.runtime_us) - np.log(train.runtime_us).mean()
    ).mean()
    assert (
        np.abs(np.log(result.predicted_us / result.runtime_us)).mean()
        < 0.65 * baseline_error
    )


def test_eviction_model_has_no_holdout_leakage(spark, tangled):
    events = read_log(spark, tangled, TASK_EVENTS)
    scores = predict_task_eviction(events).select(
        *TASK_KEY_COLUMNS, F.round("score", 6)
    )
    censored_events = flag_held_out(events, scores, TASK_KEY_COLUMNS).where(
        col("held_out").isNull() | (col("event_type") == SUBMIT)
    )
    assert scores.dropna().count() == scores.count() > 0
    assert_rows_equal(
        predict_task_eviction(censored_events).select(
            *TASK_KEY_COLUMNS, F.round("score", 6)
        ),
        scores.collect(),
    )


def test_usage_model_has_no_holdout_leakage(spark, either_plan, tangled):
    events, usage = read_logs(spark, tangled, TASK_EVENTS, TASK_USAGE)
    columns = [*TASK_KEY_COLUMNS, "predicted_cpu", "predicted_mem"]
    predictions = predict_task_usage(events, usage).select(columns)
    perturbed_cpu = col("mean_cpu") + col("held_out").isNotNull().cast("int")
    perturbed_usage = flag_held_out(usage, predictions, TASK_KEY_COLUMNS).withColumn(
        "mean_cpu", perturbed_cpu
    )
    assert (
        predictions.where("predicted_cpu >= 0 AND predicted_mem >= 0").count()
        == predictions.count()
        > 0
    )
    assert_rows_equal(
        predict_task_usage(events, perturbed_usage).select(columns),
        predictions.collect(),
    )


def test_runtime_model_has_no_holdout_leakage(spark, data_dir):
    events = read_log(spark, str(data_dir / "sf0.01"), JOB_EVENTS)
    predictions = predict_job_runtime(events).drop("runtime_us")
    is_holdout_finish = (
        col("held_out") & (col("event_type") == FINISH) & col("ts_us").between(1, 2**62)
    )
    perturbed_events = flag_held_out(events, predictions, ["job_id"]).withColumns(
        {
            "ts_us": when(is_holdout_finish, col("ts_us") + HOUR_US).otherwise(
                col("ts_us")
            ),
            "logical_job_name": when(is_holdout_finish, "renamed").otherwise(
                col("logical_job_name")
            ),
        }
    )
    assert_rows_equal(
        predict_job_runtime(perturbed_events).drop("runtime_us"), predictions.collect()
    )


def test_models_return_defaults_without_training_data(spark):
    events = make_log(
        spark,
        TASK_EVENTS,
        "job_id task_index ts_us event_type priority",
        (1, 0, 9, SUBMIT, 0),
    )
    usage = make_log(
        spark, TASK_USAGE, "job_id task_index mean_cpu assigned_mem", (1, 0, 0.5, 0.5)
    )
    jobs = make_log(
        spark, JOB_EVENTS, "job_id ts_us event_type", (1, 5, 1), (1, 9, FINISH)
    )
    assert_rows_equal(predict_task_eviction(events), [(1, 0, False, 0.5)])
    assert_rows_equal(predict_task_usage(events, usage), [(1, 0, 0.5, 0.5, 0, 0)])
    assert_rows_equal(predict_job_runtime(jobs), [(1, 4, 1)])


@pytest.mark.parametrize("trace", ["sample", "tangled"])
def test_clustering_converges_with_low_inertia_and_is_deterministic(
    spark, request, trace
):
    usage = read_log(spark, request.getfixturevalue(trace), TASK_USAGE)
    result = task_usage_clusters(usage).toPandas()
    points = result.filter(like="avg_")
    points = points / points.std(ddof=0)

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(result.cluster_id).mean()
    nearest_centroid = (
        ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (nearest_centroid == result.cluster_id).mean() >= 0.98
    assert compute_inertia(result.cluster_id) < compute_inertia(
        pd.qcut(result.avg_mean_cpu.rank(method="first"), 5, labels=False)
    )
    repartitioned_result = task_usage_clusters(usage.repartition(5)).select(
        *TASK_KEY_COLUMNS, "cluster_id"
    )
    assert_rows_equal(
        repartitioned_result, to_tuples(result, *TASK_KEY_COLUMNS, "cluster_id")
    )


@pytest.mark.parametrize(
    "sizes", [[0.1], [0.1, 0.5], [0.1] * 20 + [0.2, 0.4, 0.6, 0.8]]
)
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, sizes):
    rows = [(1, index, 0.3, size, 0.3, size) for index, size in enumerate(sizes * 3)]
    usage = make_log(
        spark,
        TASK_USAGE,
        "job_id task_index mean_cpu assigned_mem max_cpu max_mem",
        *rows
    )
    assignments = (
        task_usage_clusters(usage)
        .select("avg_assigned_mem", "cluster_id")
        .distinct()
        .collect()
    )
    assert (
        len(assignments)
        == len({row.cluster_id for row in assignments})
        == len(set(sizes))
    )


def test_clustering_raises_if_not_converged(spark, sample):
    with pytest.raises(RuntimeError, match="did not settle"):
        task_usage_clusters(
            read_log(spark, sample, TASK_USAGE), max_unsettled=0, max_steps=1
        )


def test_forecast_is_no_worse_than_weakest_seasonal_baseline(spark, sample):
    hourly = run_sql(sample, HOURS_SQL).set_index("hour")
    hourly = hourly.reindex(range(hourly.index.max() + 1)).fillna(0)
    forecasts = (
        learning.forecast_cluster_demand(spark, sample).toPandas().sort_values("hour")
    )
    assert len(forecasts) == 48
    for name, result in forecasts.groupby("series"):
        series = hourly[name].to_numpy()
        assert list(result.hour) == list(hourly.index[-24:])
        np.testing.assert_allclose(result.actual, series[-24:])
        baselines = series[-48:-24], [
            series[hour % 24 : hour : 24].mean() for hour in result.hour
        ]
        worst_baseline_mae = max(
            np.abs(series[-24:] - baseline).mean() for baseline in baselines
        )
        assert (result.forecast - result.actual).abs().mean() <= worst_baseline_mae


def test_forecast_has_no_holdout_leakage(spark):
    rows = [
        (hour * HOUR_US, (hour + 1) * HOUR_US, 1, 1.0 if hour < 72 else 50.0)
        for hour in range(96)
    ]
    usage = make_log(
        spark,
        TASK_USAGE,
        "start_us end_us job_id mean_cpu",
        *rows,
        (9 * HOUR_US, 0, 2, None)
    )
    forecasts = forecast_cluster_demand(usage).drop("hour").distinct()
    assert_rows_equal(forecasts, [("cpu", 50, 1), ("jobs", 1, 1)])


def test_flags_injected_anomalies_but_not_steady_high_load(spark):
    """Machine 1 has consistently high load. Machines 2, 3 and 4 each have one injected anomalous hour."""
    rng = np.random.default_rng(0)
    rows = []
    for machine in range(1, 21):
        for hour in range(150):
            cpu = 0.6 if machine == 1 or (machine, hour) == (2, 50) else 0.1
            disk = 0.5 if (machine, hour) == (3, 60) else None
            rows.append(
                (
                    hour * HOUR_US,
                    (hour + 1) * HOUR_US,
                    1,
                    machine,
                    machine,
                    cpu * rng.uniform(0.8, 1.2),
                    disk,
                )
            )
    usage = make_log(
        spark,
        TASK_USAGE,
        "start_us end_us job_id task_index machine_id mean_cpu mean_disk_time",
        *rows
    )
    interruptions = [(70 * HOUR_US + n, 1, n, 4, FAIL) for n in range(9)] + [
        (HOUR_US, 1, 0, 5, EVICT)
    ] * 30
    events = make_log(
        spark,
        TASK_EVENTS,
        "ts_us job_id task_index machine_id event_type",
        *interruptions
    )
    machines = make_log(
        spark, MACHINE_EVENTS, "machine_id cpu_capacity", (1, 1.0), (2, 0.0)
    )
    anomalies = machine_anomalies(usage, events, machines).select(
        "machine_id", "hour", "signal"
    )
    assert_rows_equal(
        anomalies,
        [(2, 50, "cpu_load"), (3, 60, "disk_load"), (4, 70, "n_interruptions")],
    )


def test_anomaly_rate_is_low_on_sample_trace(spark, sample):
    hourly_scores = machine_anomalies(
        *read_logs(spark, sample, TASK_USAGE, TASK_EVENTS, MACHINE_EVENTS), min_score=0
    )
    assert 0 < hourly_scores.agg(avg((col("score") >= 4).cast("int"))).first()[0] < 0.02
