"""Read CSV shards as DataFrames of raw lines: (file_path, log_name, raw_text).

A delivery is a folder in which every shard is nested, at any depth, under a folder named after its log,
such as `delivery-7/task_usage/monday/shard-00002-of-00008.csv`; `log=task_usage` works too. It can also be
a mapping from log names to arbitrary paths. As usual in Spark, names that begin with . or _ are ignored.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    left,
    length,
    lit,
    regexp_extract,
    substring_index,
    when,
    xxhash64,
)

from tracewright.sources.logs import LOGS, LogSpec

Paths = str | Sequence[str]

# Limit the files per micro-batch so that little work is lost if a stream is interrupted during a backlog.
FILES_PER_BATCH = 1000

# Split lines on LF only. Spark's default would also split on a stray carriage return inside a name.
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

UNKNOWN_LOG = "unknown"


@dataclass(frozen=True)
class Delivery:
    """A delivery's raw lines, with a fingerprint per non-empty `log_folder` that changes when its shards do."""

    lines: DataFrame
    fingerprints: Mapping[str, str]


DeliverySource = str | Mapping[str, Paths] | Delivery


def read_shards(
    spark: SparkSession, paths: Paths, log: LogSpec | None = None
) -> DataFrame:
    """Read lines from a file, folder, glob pattern or list of these. Files may be compressed.

    All lines are assigned to `log`; if omitted, it is inferred from the nearest folder named after a log.
    """
    return _as_lines(
        spark.read.options(**_TEXT_OPTIONS).text(_as_path_list(paths)), log
    )


def stream_shards(
    spark: SparkSession,
    folder: str,
    log: LogSpec | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream lines like `read_shards`, processing each file once. Move files in only when fully written."""
    reader = spark.readStream.options(
        **_TEXT_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    return _as_lines(reader.text(folder), log)


def open_delivery(spark: SparkSession, source: DeliverySource) -> Delivery:
    """Open a delivery folder, or paths keyed by log name, without reading content. Raise if a path has no files."""
    if isinstance(source, Delivery):
        return source
    if isinstance(source, str):
        listing = _list_files(spark, source, None)
        return Delivery(read_shards(spark, source), fingerprints(listing))
    if not source or not source.keys() <= LOGS.keys():
        raise ValueError(f"give paths for one or more of {', '.join(LOGS)}")
    path_log_pairs = [
        (path, LOGS[name])
        for name, paths in source.items()
        for path in _as_path_list(paths)
    ]
    listing = reduce(
        DataFrame.union, (_list_files(spark, *pair) for pair in path_log_pairs)
    )
    lines = reduce(
        DataFrame.union,
        (read_shards(spark, paths, LOGS[name]) for name, paths in source.items()),
    )
    return Delivery(lines, fingerprints(listing))


def fingerprints(df: DataFrame) -> dict[str, str]:
    """Compute an order-independent hash of the rows in each `log_folder`."""
    return dict(
        df.groupBy(log_folder()).agg(F.hex(bit_xor(xxhash64(*df.columns)))).collect()
    )


def log_folder() -> Column:
    """Return a safe folder name for a line's log: the log name if recognized, otherwise UNKNOWN_LOG."""
    return when(col("log_name").isin(*LOGS), col("log_name")).otherwise(UNKNOWN_LOG)


def _as_path_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _list_files(spark: SparkSession, path: str, log: LogSpec | None) -> DataFrame:
    try:
        listing = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(path)
        )
    except AnalysisException as error:
        raise FileNotFoundError(f"{path} does not exist") from error
    if listing.drop("content").isEmpty() and not listing.inputFiles():
        raise FileNotFoundError(f"{path} holds no file")
    return listing.select(
        "path",
        "length",
        "modificationTime",
        _infer_log_name(col("path"), log).alias("log_name"),
    )


def _infer_log_name(path: Column, log: LogSpec | None) -> Column:
    """Return the name of `log`, falling back to the nearest folder named after a log, then the parent folder."""
    if log:
        return lit(log.name)
    nearest_log = regexp_extract(path, rf"(?s).*/(?:log=)?({'|'.join(LOGS)})/", 1)
    return when(nearest_log != "", nearest_log).otherwise(
        substring_index(substring_index(path, "/", -2), "/", 1)
    )


def _as_lines(text_df: DataFrame, log: LogSpec | None) -> DataFrame:
    path = col("_metadata.file_path")
    line = col("value")
    return text_df.select(
        path.alias("file_path"),
        _infer_log_name(path, log).alias("log_name"),
        when(line.endswith("\r"), left(line, length(line) - 1))
        .otherwise(line)
        .alias("raw_text"),
    )
