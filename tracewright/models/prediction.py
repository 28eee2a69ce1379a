"""Predict evictions, resource usage and runtimes from features available at submission time.

Each model is trained on the tasks or jobs in the first `train_share` of the time range and applied
to the rest (the test set). Actual outcomes are returned alongside the predictions.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    exp,
    floor,
    greatest,
    lit,
    ln,
    log2,
    struct,
    when,
)

from tracewright.functions.aggregates import min_if, sum_if
from tracewright.functions.events import is_event
from tracewright.functions.time import before_trace_end, during_trace
from tracewright.models.backoff import BackoffMeans
from tracewright.plans.requests import REQUEST_COLUMNS
from tracewright.plans.usage import task_usage_profile
from tracewright.sources.scratch import materialize, materialize_with_metrics
from tracewright.trace import EVICT, FINISH, SCHEDULE, SUBMIT, TASK_KEY_COLUMNS

# Offset added to resource amounts before taking logarithms, since they may be 0.
_SMALL_AMOUNT = 1e-4

# Feature hashing needs no vocabulary pass and handles unseen values. This size is ample for about 40 categories.
_NUM_HASHED_FEATURES = 2048


def predict_task_eviction(
    task_events: DataFrame, train_share: float = 0.75
) -> DataFrame:
    """Predict each test task's probability of ever being evicted, using logistic regression on its first submission."""
    submission_cols = (
        "priority",
        "scheduling_class",
        "cpu_request",
        "mem_request",
        "has_constraint",
    )
    tasks = _first_submissions(
        task_events, submission_cols, bool_or(is_event(EVICT)).alias("evicted")
    )
    categoricals = {
        "priority_level": col("priority"),
        "scheduling_class": col("scheduling_class"),
        "has_constraint": col("has_constraint"),
        "cpu_size": floor(log2("cpu_request")),
        "mem_size": floor(log2("mem_request")),
    }
    feature_cols = ["priority", *categoricals]
    train_df, test_df = _split_by_time(
        tasks.withColumns(categoricals), "ts_us", train_share
    )

    # Aggregate tasks with identical features and label into one weighted example, so the solver scans few rows.
    examples, counts = materialize_with_metrics(
        train_df.groupBy(
            *feature_cols, col("evicted").cast("double").alias("label")
        ).count(),
        tasks=sum_if("count", lit(True)),
        evicted=sum_if("count", col("label") == 1),
    )
    if not 0 < counts["evicted"] < counts["tasks"]:
        return test_df.select(
            *TASK_KEY_COLUMNS,
            "evicted",
            lit((counts["evicted"] + 1) / (counts["tasks"] + 2)).alias("score"),
        )

    encoder = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES,
        inputCols=feature_cols,
        categoricalCols=list(categoricals),
        outputCol="features",
    )
    classifier = LogisticRegression(
        weightCol="count", regParam=0.01, maxIter=50, tol=1e-4
    )
    model = Pipeline(stages=[encoder, classifier]).fit(examples)
    return model.transform(test_df).select(
        *TASK_KEY_COLUMNS, "evicted", vector_to_array("probability")[1].alias("score")
    )


def predict_task_usage(
    task_events: DataFrame, task_usage: DataFrame, train_share: float = 0.75
) -> DataFrame:
    """Predict each test task's mean CPU and memory usage from its requests and its user's history.

    The model learns the usage-to-request ratio per user, and per user and exact request, which usually
    identifies one program. Null or zero requests are imputed with the training set's geometric mean.
    """
    outcome_cols = ["avg_mean_cpu", "avg_assigned_mem"]
    submissions = _first_submissions(
        task_events.filter(is_event(SUBMIT)), ("user_name", *REQUEST_COLUMNS)
    )
    tasks = submissions.join(
        task_usage_profile(task_usage).select(*TASK_KEY_COLUMNS, *outcome_cols),
        list(TASK_KEY_COLUMNS),
        "left",
    )
    train_df, test_df = (
        split.dropna(subset=outcome_cols)
        for split in _split_by_time(tasks, "ts_us", train_share)
    )

    geometric_means = train_df.agg(
        *(exp(avg(ln(name))).alias(name) for name in REQUEST_COLUMNS)
    ).first()

    def impute_request(request_col: str) -> Column:
        return when(col(request_col) > 0, col(request_col)).otherwise(
            geometric_means[request_col] or _SMALL_AMOUNT
        )

    def to_log_ratio(usage_col: str, request_col: str) -> Column:
        return ln(
            (greatest(usage_col, lit(0.0)) + _SMALL_AMOUNT)
            / impute_request(request_col)
        )

    def from_log_ratio(log_ratio_col: str, request_col: str) -> Column:
        return greatest(
            impute_request(request_col) * exp(log_ratio_col) - _SMALL_AMOUNT, lit(0.0)
        )

    targets = {
        "cpu": to_log_ratio("avg_mean_cpu", "cpu_request"),
        "mem": to_log_ratio("avg_assigned_mem", "mem_request"),
    }
    model = BackoffMeans.fit(
        train_df.withColumns(targets),
        list(targets),
        [["user_name"], ["user_name", *REQUEST_COLUMNS]],
    )
    return model.predict(test_df).select(
        *TASK_KEY_COLUMNS,
        *outcome_cols,
        from_log_ratio("expected_cpu", "cpu_request").alias("predicted_cpu"),
        from_log_ratio("expected_mem", "mem_request").alias("predicted_mem"),
    )


def predict_job_runtime(job_events: DataFrame, train_share: float = 0.75) -> DataFrame:
    """Predict each test job's runtime (first schedule to first finish) from its scheduling class, user and logical name."""
    feature_cols = ("scheduling_class", "user_name", "logical_job_name")
    jobs = (
        job_events.filter(during_trace())
        .groupBy("job_id")
        .agg(
            min_if("ts_us", is_event(SCHEDULE)).alias("start_us"),
            min_if("ts_us", is_event(FINISH)).alias("finish_us"),
            *(
                min_if(struct("ts_us", name), col(name).isNotNull()).alias(name)
                for name in feature_cols
            ),
        )
        .filter(col("finish_us") > col("start_us"))
    )
    start = col("start_us")
    features_at_start = (
        when(col(name)["ts_us"] <= start, col(name)[name]).alias(name)
        for name in feature_cols
    )
    runtime = (col("finish_us") - start).alias("runtime_us")
    train_df, test_df = _split_by_time(
        jobs.select("job_id", "start_us", runtime, *features_at_start),
        "start_us",
        train_share,
    )

    examples = train_df.withColumn("log_runtime", ln("runtime_us"))
    model = BackoffMeans.fit(
        examples, ["log_runtime"], [[name] for name in feature_cols]
    )
    return model.predict(test_df).select(
        "job_id", "runtime_us", exp("expected_log_runtime").alias("predicted_us")
    )


def _first_submissions(
    task_events: DataFrame, submission_cols: tuple[str, ...], *outcome_aggs: Column
) -> DataFrame:
    """Return ts_us and `submission_cols` from each submitted task's first submission, plus the outcome aggregates."""
    first_submission = min_if(
        struct("ts_us", *submission_cols), is_event(SUBMIT) & before_trace_end()
    )
    tasks = task_events.groupBy(*TASK_KEY_COLUMNS).agg(
        first_submission.alias("first"), *outcome_aggs
    )
    return tasks.filter(col("first").isNotNull()).select("*", "first.*").drop("first")


def _split_by_time(
    df: DataFrame, time_col: str, train_share: float
) -> tuple[DataFrame, DataFrame]:
    """Split into a training set (up to `train_share` of the maximum timestamp, inclusive) and a test set."""
    materialized_df = materialize(df)
    cutoff = train_share * (materialized_df.agg(F.max(time_col)).first()[0] or 0)
    return materialized_df.filter(col(time_col) <= cutoff), materialized_df.filter(
        col(time_col) > cutoff
    )
