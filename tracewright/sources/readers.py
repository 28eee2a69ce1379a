"""Batch and streaming readers for the logs in a trace folder.

Logs are resolved by name: as Parquet in `NAME.parquet`, as a table that an ingest job wrote to
`NAME/`, or as headerless CSV in `NAME.csv` or in any number of shards under `NAME/`.
"""

from pyspark.sql import DataFrame, SparkSession

from tracewright.sources import files
from tracewright.sources.logs import LogSpec
from tracewright.sources.shards import (
    FILES_PER_BATCH,
    Delivery,
    Paths,
    fingerprints,
    read_shards,
    stream_shards,
)
from tracewright.sources.tables import Table
from tracewright.sources.validation import parse_valid_rows, parse_lines_permissive

_ARCHIVE_SCHEMA = "file_path string, line_no bigint, log_name string, raw_text string"


def read_csv(
    spark: SparkSession, paths: Paths, log: LogSpec, strict: bool = True
) -> DataFrame:
    """Read CSV shards into a typed DataFrame. Invalid lines fail the query, or are skipped if `strict` is False."""
    return parse_valid_rows(read_shards(spark, paths, log), log, strict=strict)


def read_log(spark: SparkSession, folder: str, log: LogSpec) -> DataFrame:
    """Read a log from a trace folder with its declared schema, detecting the storage format."""
    base_path = f"{folder}/{log.name}"
    if files.exists(spark, f"{base_path}.parquet"):
        return spark.read.schema(log.schema).parquet(f"{base_path}.parquet")
    if Table(spark, base_path).exists():
        return Table(spark, base_path).read().select(*log.columns)
    for path in (f"{base_path}.csv", base_path):
        if files.exists(spark, path):
            return read_csv(spark, path, log)
    raise FileNotFoundError(f"{folder} holds no {log.name} log")


def read_logs(spark: SparkSession, folder: str, *logs: LogSpec) -> list[DataFrame]:
    """Read multiple logs from a trace folder, in the order given."""
    return [read_log(spark, folder, log) for log in logs]


def stream_log(
    spark: SparkSession,
    folder: str,
    log: LogSpec,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a log from a trace folder as new Parquet files or CSV shards arrive.

    Failing on an invalid CSV line would block the stream permanently, so it is passed downstream in
    the BAD_LINE column instead. Every streaming job writes these lines to its quarantine table.
    """
    # File stream sources reject single-file paths, but a glob pattern matches either a file or a folder.
    pattern = f"{folder}/{{{log.name}}}"
    if files.exists(spark, f"{folder}/{log.name}.parquet"):
        reader = spark.readStream.schema(log.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(f"{pattern}.parquet")
    if Table(spark, f"{folder}/{log.name}").exists():
        raise ValueError(
            f"{folder}/{log.name} is an ingested table; follow the shards it is loaded from"
        )
    for suffix in (".csv", ""):
        if files.exists(spark, f"{folder}/{log.name}{suffix}"):
            return parse_lines_permissive(
                stream_shards(spark, pattern + suffix, log, files_per_batch), log
            )
    raise FileNotFoundError(f"{folder} holds no {log.name} log")


def read_archived_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read `shard_lines.parquet`: delivered files, not yet loaded, archived as one row per line."""
    return spark.read.schema(_ARCHIVE_SCHEMA).parquet(f"{folder}/shard_lines.parquet")


def read_archived_delivery(spark: SparkSession, folder: str) -> Delivery:
    """Read the archived lines as a Delivery, using their recorded file paths and log names."""
    lines = read_archived_lines(spark, folder)
    return Delivery(lines, fingerprints(lines))


def stream_archived_lines(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the archive as new files arrive, preserving each line's original file path and log name."""
    reader = spark.readStream.schema(_ARCHIVE_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(f"{folder}/{{shard_lines}}.parquet")
