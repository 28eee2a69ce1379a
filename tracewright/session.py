"""Helpers to create a SparkSession, run actions concurrently and distribute the package to executors."""

import io
import zipfile
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from weakref import WeakSet

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tracewright.sources import files
from tracewright.sources.scratch import shared_folder

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reuse the codegen cache across job steps and streaming micro-batches.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_CONTEXTS_WITH_PACKAGE = WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the spark-submit setting applies."""
    builder = SparkSession.builder.appName("tracewright").config(
        map={**_DEFAULT_SPARK_CONF, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], object]]
) -> None:
    """Run independent Spark actions concurrently, so small ones can use capacity left idle by large ones.

    Waits for all actions to complete before raising the first failure, if any.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()


def distribute_package(spark: SparkSession) -> None:
    """Ship the package source to the executors once per SparkContext, so they do not need it installed."""
    package_dir = Path(__file__).parent
    if spark.sparkContext in _CONTEXTS_WITH_PACKAGE or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    temp_dir = files.TemporaryFolder(spark, shared_folder(spark)).path
    zip_path = f"{temp_dir}/{temp_dir.rpartition('/')[2]}.zip"
    files.publish_bytes(spark, zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _CONTEXTS_WITH_PACKAGE.add(spark.sparkContext)
