"""Validate a new delivery of shards and merge it into existing tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    octet_length,
    regexp_extract,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from tracewright.functions.time import before_trace_end
from tracewright.jobs.ingest import set_aside
from tracewright.plans.capacity import machine_state_aggregates
from tracewright.session import run_concurrently
from tracewright.sources.logs import MACHINE_EVENTS
from tracewright.sources.scratch import checkpoint, materialize, scratch_scope
from tracewright.sources.tables import KeyedTable, LogTable, Table
from tracewright.sources.validation import parse_valid_rows
from tracewright.trace import ADD

_SHARD_PATH = r"(?s)\A(.*)/shard-([0-9]{5})-of-([0-9]{5})\.csv\z"


def shard_inventory(lines: DataFrame) -> DataFrame:
    """List every expected or found shard with its size and state: 'present', 'missing' or 'unexpected'.

    A file FOLDER/shard-N-of-M.csv implies that the folder should hold shards 0 to M - 1. Other files are ignored.
    """
    folder, shard_no, n_shards = (
        regexp_extract("file_path", _SHARD_PATH, group) for group in (1, 2, 3)
    )
    file_sizes = checkpoint(
        lines.groupBy("file_path").agg(
            count("*").alias("n_lines"),
            F.sum(octet_length("raw_text") + 1).alias("n_bytes"),
        )
    )
    found = file_sizes.withColumns(
        {
            "folder": folder,
            "n_shards": n_shards.try_cast("int"),
            "shard_no": shard_no.try_cast("int"),
        }
    ).filter(col("n_shards").isNotNull())
    expected = (
        found.select("folder", "n_shards")
        .filter(col("n_shards") > 0)
        .distinct()
        .withColumn("shard_no", explode(sequence(lit(0), col("n_shards") - 1)))
    )
    state = (
        when(col("shard_no") >= col("n_shards"), "unexpected")
        .when(col("n_lines").isNull(), "missing")
        .otherwise("present")
    )
    return expected.join(found, expected.columns, "full").select(
        *expected.columns,
        state.alias("state"),
        *(zeroifnull(name).alias(name) for name in ("n_lines", "n_bytes"))
    )


def merge_delivery(target: LogTable, lines: DataFrame, quarantine: Table) -> DataFrame:
    """Append the valid, deduplicated rows that are not already in the target and return the full log.

    Only files for the delivered days are scanned for duplicates, and none are rewritten. The merge is idempotent.
    """
    set_aside(lines, target.log, quarantine)
    with scratch_scope():
        incoming = materialize(parse_valid_rows(lines, target.log))
        target.append(find_new_rows(target.read_days_of(incoming), incoming))
    return target.read()


def find_new_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the distinct incoming rows that are not in `existing`, using null-safe equality.

    Existing rows are first prefiltered with a semi join on the row hash, which shuffles at most one hash
    per existing row. Only the few rows with a matching hash are then compared on all columns.
    """
    row_hash = xxhash64(*incoming.columns).alias("_hash")
    existing = existing.select(*incoming.columns, row_hash)
    matched_hashes = materialize(
        existing.select("_hash")
        .join(incoming.select(row_hash), "_hash", "left_semi")
        .distinct()
    )
    return incoming.subtract(
        existing.join(matched_hashes, "_hash", "left_semi").drop("_hash")
    )


class MachineStateTable:
    """A persisted table of each machine's current state and capacity.

    Each value is stored with its event timestamp, so updates are idempotent and deliveries can be
    applied in any order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, path, ["machine_id"], max_writes=1, merge=self._merge
        )

    def apply_events(self, machine_events: DataFrame) -> None:
        """Upsert the state of each machine in the events. The first call creates the table."""
        aggregates = (
            aggregate.alias(name)
            for name, aggregate in machine_state_aggregates().items()
        )
        events = machine_events.filter(before_trace_end())
        self.table.upsert(
            events.groupBy("machine_id").agg(
                F.max("ts_us").alias("last_us"), *aggregates
            )
        )

    def apply_delivery(self, lines: DataFrame, quarantine: Table) -> None:
        """Apply a delivery's valid machine event lines and quarantine the invalid ones."""
        apply_valid = partial(
            self.apply_events, parse_valid_rows(lines, MACHINE_EVENTS)
        )
        run_concurrently(
            self.table.spark,
            [apply_valid, partial(set_aside, lines, MACHINE_EVENTS, quarantine)],
        )

    def read(self) -> DataFrame:
        """(machine_id, last_us, online, cpu_capacity, mem_capacity); null where nothing is known."""
        return self.table.read().select(
            "machine_id",
            "last_us",
            (col("power.value") == ADD).alias("online"),
            col("cpu.value").alias("cpu_capacity"),
            col("mem.value").alias("mem_capacity"),
        )

    @staticmethod
    def _merge(versions: DataFrame) -> DataFrame:
        latest_readings = (
            F.min(name).alias(name) for name in machine_state_aggregates()
        )
        return versions.groupBy("machine_id").agg(
            F.max("last_us").alias("last_us"), *latest_readings
        )
