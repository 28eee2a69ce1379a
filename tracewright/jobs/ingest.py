"""Load CSV shards into typed tables and quarantine invalid lines."""

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tracewright.session import run_concurrently
from tracewright.sources.logs import LogSpec
from tracewright.sources.shards import (
    UNKNOWN_LOG,
    Delivery,
    Paths,
    log_folder,
    read_shards,
)
from tracewright.sources.tables import LogTable, Table
from tracewright.sources.validation import (
    find_invalid_lines,
    format_error_message,
    parse_valid_rows,
)

_log = logging.getLogger(__name__)


class BadLineError(ValueError):
    """Raised when a strict load encounters an invalid line."""


def ingest_log(
    spark: SparkSession,
    log: LogSpec,
    paths: Paths,
    output_dir: str,
    strict: bool = False,
) -> DataFrame:
    """Load a file, folder, glob or list of shards into the table `output_dir/LOG` and return its rows.

    Invalid lines are written to `output_dir/quarantine/LOG` with their file path, raw text and reason. If `strict`,
    any invalid line then fails the job, leaving the table unchanged. A rerun overwrites both outputs.
    """
    return ingest_lines(read_shards(spark, paths, log), log, output_dir, strict)


def ingest_lines(
    lines: DataFrame,
    log: LogSpec,
    output_dir: str,
    strict: bool = False,
    tag: str | None = None,
) -> DataFrame:
    """Ingest one log from a DataFrame of raw lines, like `ingest_log`. Outputs last written with `tag` are skipped."""
    spark = lines.sparkSession
    table = LogTable(spark, f"{output_dir}/{log.name}", log)
    quarantine = Table(spark, f"{output_dir}/quarantine/{log.name}")
    write_invalid = partial(quarantine.replace, find_bad_lines(lines, log), tag)
    write_valid = partial(table.replace, parse_valid_rows(lines, log), tag)
    if strict:
        write_invalid()
        first_error = (
            quarantine.read().select(format_error_message(col("reason"))).first()
        )
        if first_error:
            raise BadLineError(
                f"{first_error[0]}\nAll bad lines are in {quarantine.path}"
            )
        write_valid()
    else:
        run_concurrently(spark, [write_valid, write_invalid])
    return table.read()


def find_bad_lines(lines: DataFrame, log: LogSpec) -> DataFrame:
    """Return the invalid lines of the given log."""
    return find_invalid_lines(lines.filter(col("log_name") == log.name), [log])


def set_aside(lines: DataFrame, log: LogSpec, quarantine: Table) -> None:
    """Quarantine the log's invalid lines. A redelivered file replaces only its own quarantined lines."""
    rejected = find_bad_lines(lines, log)
    if quarantine.exists():
        delivered_files = (
            lines.filter(col("log_name") == log.name)
            .select("file_path", "log_name")
            .distinct()
        )
        retained_lines = quarantine.read().join(
            delivered_files, delivered_files.columns, "left_anti"
        )
        rejected = rejected.unionByName(retained_lines, allowMissingColumns=True)
    quarantine.replace(rejected)


def handle_missing_and_unknown_logs(
    delivery: Delivery, required_logs: Iterable[LogSpec], quarantine_dir: str
) -> None:
    """Warn about required logs with no shards and write lines from unknown logs to `quarantine_dir/unknown`."""
    for name in sorted(
        {log.name for log in required_logs} - delivery.fingerprints.keys()
    ):
        _log.warning("the delivery has no shard of %s", name)
    if UNKNOWN_LOG in delivery.fingerprints:
        _log.warning(
            "some shards belong to no known log; their lines go to %s/%s",
            quarantine_dir,
            UNKNOWN_LOG,
        )
    unknown_lines = find_invalid_lines(
        delivery.lines.filter(log_folder() == UNKNOWN_LOG), logs=[]
    )
    quarantine = Table(delivery.lines.sparkSession, f"{quarantine_dir}/{UNKNOWN_LOG}")
    quarantine.replace(unknown_lines, delivery.fingerprints.get(UNKNOWN_LOG, "none"))


def quarantine_bad_lines(lines: DataFrame, quarantine_dir: str) -> DataFrame:
    """Write all invalid lines to a quarantine table partitioned by log and return them."""
    quarantine = Table(lines.sparkSession, quarantine_dir, partition_by="log")
    quarantine.replace(find_invalid_lines(lines).withColumn("log", log_folder()))
    return quarantine.read().drop("log")
