"""Base classes for running streaming jobs and correcting stored results for late-arriving data."""

from abc import ABC, abstractmethod
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from tracewright.functions.time import add_duration, period_index
from tracewright.operators.frames import union_by_name
from tracewright.operators.groups import groups_of
from tracewright.sources.scratch import materialize, scratch_scope
from tracewright.sources.tables import KeyedTable, Table
from tracewright.sources.validation import BAD_LINE
from tracewright.streaming.history import HistoryTable
from tracewright.trace import HOUR_US

ROW = "row"


class StreamJob(ABC):
    """A streaming job that keeps its output tables and checkpoint in one folder.

    Spark replays the last micro-batch after an interruption. Appends are tagged with the batch ID, so those
    already committed are skipped. Invalid CSV lines are written to `quarantine` in the batch that read them.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.quarantine = Table(spark, f"{folder}/quarantine")

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming plan that transforms the input streams into the rows passed to `store`."""

    @abstractmethod
    def store(self, batch_df: DataFrame, tag: str) -> None:
        """Apply one micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last committed micro-batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with trigger interval `every` (e.g. '1 minute'), or availableNow if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        valid_streams = (
            df.filter(isnull(BAD_LINE)).drop(BAD_LINE) if BAD_LINE in df.columns else df
            for df in streams
        )
        invalid_streams = (
            df.select(BAD_LINE).filter(isnotnull(BAD_LINE))
            for df in streams
            if BAD_LINE in df.columns
        )
        return (
            union_by_name(self.prepare(*valid_streams), *invalid_streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._process)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(*streams).awaitTermination()
        try:
            return self.result()
        except FileNotFoundError:
            # No data has arrived yet, so no batch has created the tables.
            self.store(
                self.spark.read.schema(self.prepare(*streams).schema).parquet(),
                "no-batch",
            )
            return self.result()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        with scratch_scope():
            if BAD_LINE in batch_df.columns:
                validated_df = materialize(batch_df)
                self.quarantine.append(
                    validated_df.filter(isnotnull(BAD_LINE)).select(f"{BAD_LINE}.*"),
                    tag,
                )
                batch_df = validated_df.filter(isnull(BAD_LINE)).drop(BAD_LINE)
            self.store(batch_df, tag)


class UpsertJob(StreamJob):
    """A streaming aggregation, backed by Spark's state store, whose updated rows are upserted by `keys`."""

    output_mode = "update"
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/result", self.keys)

    def store(self, batch_df: DataFrame, tag: str) -> None:
        # A replayed batch must be consumed again for Spark to commit its state. The upsert is idempotent.
        self.table.upsert(batch_df)

    def result(self) -> DataFrame:
        return self.table.read()


class Revision(NamedTuple):
    """Recomputed `results` to upsert, and `withdrawn` rows to delete unless their key is also in `results`."""

    results: DataFrame
    withdrawn: DataFrame | None = None


class RevisionJob(UpsertJob):
    """A job whose results can be split, merged or retracted by late-arriving rows.

    This requires the input rows, and the state store would hold a machine's entire history as a
    single value. The rows are kept in a `HistoryTable` instead, and each micro-batch uses the
    batch analysis to recompute only the results that its rows can affect.
    """

    output_mode = "append"
    history_period_us = HOUR_US

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.history = HistoryTable(spark, f"{folder}/history", self.history_period_us)

    def filed_as(self) -> tuple[Column, Column]:
        """Return the record type and timestamp expressions used to partition the history table."""
        return lit(ROW), col("ts_us")

    @abstractmethod
    def derive(self, df: DataFrame) -> DataFrame:
        """Compute results from a subset of the history rows."""

    @abstractmethod
    def revise(self, new_rows: DataFrame) -> Revision:
        """Compute the changes to the stored results caused by `new_rows`, which are already in the history."""

    def store(self, batch_df: DataFrame, tag: str) -> None:
        new_rows = self.history.append(batch_df, *self.filed_as(), tag)
        if not self.table.exists():
            self.table.upsert(self.derive(new_rows), tag=tag)
        elif self.table.last_tag() != tag and not new_rows.isEmpty():
            results, retractions = self.revise(new_rows)
            if retractions is not None:
                results = materialize(results)
                retractions = retractions.join(results, list(self.keys), "left_anti")
            self.table.upsert(results, removed=retractions, tag=tag)

    def history_in(self, slots: DataFrame, slot_us: int) -> DataFrame:
        """Return the history rows for the given (machine_id, slot) pairs, where each slot is `slot_us` long."""
        slot_start = col("slot") * slot_us
        history_df = self.history.read_around(
            slots, ROW, slot_start, add_duration(slot_start, slot_us - 1)
        )
        history_df = history_df.withColumn(
            "slot", period_index(self.filed_as()[1], slot_us)
        )
        return materialize(
            groups_of(history_df, "machine_id", "slot")
            .lookup(history_df, slots, "left_semi")
            .drop("slot")
        )
