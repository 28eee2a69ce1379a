"""Day-ahead forecasting of hourly cluster demand."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    greatest,
    lag,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from tracewright.functions.time import period_index
from tracewright.sources.scratch import materialize_with_metrics
from tracewright.trace import HOUR_US

_HOURS_PER_DAY = 24


def forecast_cluster_demand(task_usage: DataFrame) -> DataFrame:
    """Return actual and forecast active jobs and CPU hours for each of the trace's last 24 hours.

    The forecast is a weighted average of the historical mean for that hour of day and the previous
    day's value. Each series' weight is fitted by least squares on its earlier days: it is high if demand
    drifts and low if it is only noisy. The weight is clamped to [0, 1], so the forecast error never
    exceeds that of the worse component.
    """
    duration_us = col("end_us") - col("start_us")
    hourly_demand, metrics = materialize_with_metrics(
        task_usage.filter(duration_us > 0)
        .groupBy(period_index("start_us", HOUR_US).alias("hour"))
        .agg(
            count_distinct("job_id").cast("double").alias("jobs"),
            F.sum(col("mean_cpu") * (duration_us / HOUR_US)).alias("cpu"),
        ),
        n_hours=zeroifnull(F.max("hour") + 1),
    )
    all_hours = task_usage.sparkSession.range(metrics["n_hours"]).toDF("hour")
    series = (
        all_hours.join(hourly_demand, "hour", "left")
        .fillna(0.0)
        .unpivot("hour", ["jobs", "cpu"], "series", "actual")
    )

    # From here on there is one row per series and hour, regardless of input size.
    hour_window = Window.partitionBy("series", col("hour") % _HOURS_PER_DAY).orderBy(
        "hour"
    )
    baseline, actual = col("usual"), col("actual")
    features = series.withColumn(
        "usual",
        avg(actual).over(hour_window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    features = features.withColumn("drift", lag(actual).over(hour_window) - baseline)

    is_train = col("hour") < metrics["n_hours"] - _HOURS_PER_DAY
    series_window = Window.partitionBy("series")
    drift = when(is_train, col("drift"))
    slope = try_divide(
        F.sum(drift * (actual - baseline)).over(series_window),
        F.sum(drift * drift).over(series_window),
    )
    weight = least(greatest(slope, lit(0.0)), lit(1.0))
    forecast = coalesce(
        baseline + weight * col("drift"),
        avg(when(is_train, actual)).over(series_window),
    )
    return features.select(
        "series", "hour", "actual", greatest(forecast, lit(0.0)).alias("forecast")
    ).filter(~is_train)
