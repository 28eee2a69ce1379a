"""Intermediate results, stored in the cluster's shared folder so that they survive executor loss."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession

from tracewright.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_MAX_WAVES = 4

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder set by spark.checkpoint.dir. Only local sessions fall back to a temporary folder."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = TemporaryFolder(spark, Path(tempfile.gettempdir()).as_uri()).path
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when the enclosing `scratch_scope`, or the application, exits."""
    folder = TemporaryFolder(spark, shared_folder(spark))
    if scope := _SCOPE.get():
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the block on exit, so they do not accumulate in a long-running job.

    DataFrames built inside the block must be written or collected before it exits.
    """
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch folder as Parquet and read it back.

    Use this for large results shared by several plans, and in every iteration of a loop: each reader
    gets its own column pruning, and the optimizer has accurate sizes when choosing a join strategy.
    """
    spark = rows.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize the DataFrame and compute aggregate metrics on the stored copy, e.g. for a convergence check."""
    # An Observation would avoid the second read, but leaves Spark 4.1 unable to serialize ML models.
    materialized_df = materialize(rows)
    return (
        materialized_df,
        materialized_df.agg(*(metric.alias(name) for name, metric in metrics.items()))
        .first()
        .asDict(),
    )


@contextmanager
def bucketed(
    rows: DataFrame, key: str, n_buckets: int, **options: str
) -> Iterator[DataFrame]:
    """Yield the rows as a temporary bucketed table, so that joins on `key` do not need to shuffle them."""
    spark = rows.sparkSession
    table_name = f"tracewright_{uuid.uuid4().hex}"
    with scratch_scope():
        writer = rows.write.options(**options).bucketBy(n_buckets, key)
        writer.saveAsTable(table_name, "parquet", path=f"{scratch_folder(spark)}/rows")
        try:
            yield spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete shuffle files as each query finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize_in_batches(
    spark: SparkSession, rows_of: Callable[[int, int], DataFrame], n_pieces: int
) -> DataFrame:
    """Materialize `rows_of(batch_index, n_batches)` for each batch sequentially and return the combined result.

    Use this for a job with `n_pieces` independent work units whose shuffle is much larger than its output:
    only one batch's shuffle files are on disk at a time. Too few units to occupy all cores run as one batch.
    """
    n_batches = min(
        math.ceil(max(n_pieces, 1) / spark.sparkContext.defaultParallelism), _MAX_WAVES
    )
    folder = scratch_folder(spark)
    paths = [f"{folder}/wave-{batch_index}" for batch_index in range(n_batches)]
    with short_lived_shuffles(spark):
        for batch_index, path in enumerate(paths):
            rows = rows_of(batch_index, n_batches)
            rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(*paths)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly compute a small result and truncate its lineage with a reliable checkpoint.

    Avoid this in loops: a checkpoint inherits its plan's size estimate, which joins square on every iteration.
    """
    shared_folder(rows.sparkSession)
    return rows.checkpoint()
