"""Streaming ingestion of shards for all logs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from tracewright.operators.frames import union_by_name
from tracewright.session import run_concurrently
from tracewright.sources.logs import LOGS, LogSpec
from tracewright.sources.tables import Table
from tracewright.sources.validation import find_invalid_lines, parse_valid_rows
from tracewright.streaming.base import StreamJob


class ShardIngest(StreamJob):
    """Appends each streamed line exactly once to its log's typed table or to the quarantine table.

    The input is `stream_shards` over a landing folder, or `stream_archived_lines`. Rows record their source
    file in file_path. The job's folder can be read as a trace folder.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.tables = {
            log: Table(spark, f"{folder}/{name}") for name, log in LOGS.items()
        }

    def prepare(self, lines: DataFrame) -> DataFrame:
        return lines.filter(col("raw_text") != "")

    def store(self, batch_df: DataFrame, tag: str) -> None:
        def append_valid_rows(log: LogSpec) -> None:
            self.tables[log].append(parse_valid_rows(batch_df, log, "file_path"), tag)

        def quarantine_invalid_lines() -> None:
            self.quarantine.append(find_invalid_lines(batch_df), tag)

        batch_df.persist()
        try:
            run_concurrently(
                self.spark,
                [
                    quarantine_invalid_lines,
                    *(partial(append_valid_rows, log) for log in self.tables),
                ],
            )
        finally:
            batch_df.unpersist()

    def result(self) -> DataFrame:
        """Summarize the output tables per file and log: n_good, n_bad and the time range of the valid rows."""
        valid_dfs = (
            table.read().select(
                "file_path",
                lit(log.name).alias("log_name"),
                lit(1).alias("n_good"),
                *(
                    col(log.time_column).alias(name)
                    for name in ("min_time", "max_time")
                ),
            )
            for log, table in self.tables.items()
        )
        invalid_df = self.quarantine.read().select(
            "file_path", "log_name", lit(1).alias("n_bad")
        )
        return (
            union_by_name(*valid_dfs, invalid_df)
            .groupBy("file_path", "log_name")
            .agg(
                *(zeroifnull(F.sum(name)).alias(name) for name in ("n_good", "n_bad")),
                F.min("min_time").alias("min_time"),
                F.max("max_time").alias("max_time"),
            )
        )
