"""Parquet tables that an interrupted or retried job cannot corrupt or write duplicates to.

Each write is staged in a hidden folder and committed by publishing a small manifest. Only then are the
replaced folders moved out of the table and the new ones, `[partition=value/]write=ID`, moved in. Any Parquet
reader that skips hidden names therefore never sees a row twice, and `Table.read` sees only complete writes.
Files are never deleted; `unused_folders` lists what a retention job may remove. Concurrent writers are not supported.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit, max_by, struct
from pyspark.sql.types import StructType

from tracewright.functions.time import period_index
from tracewright.sources import files
from tracewright.sources.logs import LogSpec

_log = logging.getLogger(__name__)

_WRITE_ID_COLUMN = "write"
_TOMBSTONE_COLUMN = "_removed"
_WORK_DIR = "_work"
_CHANGES_PREFIX = "_changes/"

# Later days, including the "after the trace ended" sentinel, share one partition.
_MAX_DAY = 3660

_KeepPredicate = Callable[[str, set[str]], bool]


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    write_id: str = ""
    tag: str | None = None
    schema: dict | None = None
    folders: Sequence[str] = ()
    replaced: Sequence[str] = ()

    @property
    def added(self) -> list[str]:
        return [folder for folder in self.folders if folder.endswith(self.write_id)]


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("/")[0].partition("=")[2]


def _keep_all(partition: str, written: set[str]) -> bool:
    return True


def _keep_none(partition: str, written: set[str]) -> bool:
    return False


def _keep_unwritten(partition: str, written: set[str]) -> bool:
    return partition not in written


class Table:
    """A Parquet table, optionally partitioned by one column.

    A write may carry a `tag` that identifies its input, such as a micro-batch. The write is skipped
    if the last commit had the same tag, which makes retries idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._manifest().version > 0

    def last_tag(self) -> str | None:
        """Return the tag of the last committed write."""
        return self._manifest().tag

    def read(self) -> DataFrame:
        """Read the current snapshot. It excludes later writes and stays valid until its rows are replaced."""
        return self.read_partitions(lambda partition: True)

    def read_partitions(self, predicate: Callable[[str], bool]) -> DataFrame:
        """Read the partitions whose string value satisfies `predicate`. The rest are pruned without being listed."""
        manifest = self._manifest()
        folders = [
            folder
            for folder in manifest.folders
            if predicate(_parse_partition_value(folder))
        ]
        return self._load(manifest, folders).drop(_WRITE_ID_COLUMN)

    def read_last_write(self) -> DataFrame:
        """Read only the rows added by the last committed write."""
        manifest = self._manifest()
        return self._load(manifest, manifest.added).drop(_WRITE_ID_COLUMN)

    def replace(self, df: DataFrame, tag: str | None = None) -> None:
        """Overwrite the whole table with `df`."""
        if self._is_new(tag):
            self._write(df, tag, _keep_none)

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        """Append `df` to the table."""
        if self._is_new(tag):
            self._write(df, tag, _keep_all)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        self._write(df, None, _keep_unwritten)

    def compact(self, max_writes: int = 1) -> None:
        """Compact each partition that has more than `max_writes` writes into a single write."""
        manifest = self._manifest()
        write_counts = Counter(map(_parse_partition_value, manifest.folders))
        if max(write_counts.values(), default=0) > max_writes:
            df = self.read_partitions(
                lambda partition: write_counts[partition] > max_writes
            )
            self._write(
                df.hint("rebalance", *filter(None, [self.partition_by])),
                manifest.tag,
                _keep_unwritten,
            )

    def unused_folders(self) -> list[str]:
        """List the folders of replaced or aborted writes. Call only while no job is writing to the table."""
        self._manifest()
        patterns = (
            f"{_WORK_DIR}/*/*/{_WRITE_ID_COLUMN}=*",
            f"{_WORK_DIR}/*/*/*/{_WRITE_ID_COLUMN}=*",
        )
        return [
            f"{self.path}/{name}"
            for pattern in patterns
            for name in files.glob(self.spark, self.path, pattern)
        ]

    def _is_new(self, tag: str | None) -> bool:
        if tag is None or tag != self.last_tag():
            return True
        _log.info("%s already holds %s", self.path, tag)
        return False

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_manifests/{version:010d}.json"

    def _manifest(self) -> _Manifest:
        """Load and apply the latest manifest. Versions are contiguous, so exponential search avoids a listing."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if upper_bound == 1:
            return _Manifest()
        latest_version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        manifest = _Manifest(
            **json.loads(
                files.read_text(self.spark, self._manifest_path(latest_version))
            )
        )
        self._swap_folders(manifest)
        return manifest

    def _swap_folders(self, manifest: _Manifest) -> None:
        """Move the replaced folders out and then the staged ones in, resuming if an earlier swap was interrupted."""
        work_dir = f"{self.path}/{_WORK_DIR}/{manifest.write_id}"
        moves = [
            (f"{self.path}/{folder}", f"{work_dir}/old/{folder}")
            for folder in manifest.replaced
        ]
        moves += [
            (f"{work_dir}/new/{folder}", f"{self.path}/{folder}")
            for folder in manifest.added
        ]
        if moves and files.exists(self.spark, moves[-1][0]):
            for source, target in moves:
                files.move(self.spark, source, target)

    def _load(
        self, manifest: _Manifest, folders: Sequence[str], prefix: str = ""
    ) -> DataFrame:
        if manifest.schema is None:
            raise FileNotFoundError(f"no completed table at {self.path}")
        reader = self.spark.read.schema(
            StructType.fromJson(manifest.schema).add(_WRITE_ID_COLUMN, "string")
        )
        df = reader.option("basePath", f"{self.path}/{prefix}").parquet(
            *(f"{self.path}/{name}" for name in folders)
        )
        return df.select(
            *(field["name"] for field in manifest.schema["fields"]), _WRITE_ID_COLUMN
        )

    def _write(
        self,
        df: DataFrame,
        tag: str | None,
        should_keep: _KeepPredicate,
        prefix: str = "",
    ) -> None:
        previous_manifest = self._manifest()
        version = previous_manifest.version + 1
        write_id = f"{version:010d}-{uuid.uuid4().hex[:12]}"
        added = self._write_files(df, write_id, prefix)
        written = {_parse_partition_value(folder) for folder in added}
        retained = [
            folder
            for folder in previous_manifest.folders
            if should_keep(_parse_partition_value(folder), written)
        ]
        replaced = sorted(set(previous_manifest.folders).difference(retained))
        manifest = _Manifest(
            version, write_id, tag, df.schema.jsonValue(), retained + added, replaced
        )
        files.publish_text(
            self.spark, self._manifest_path(version), json.dumps(asdict(manifest))
        )
        self._swap_folders(manifest)
        _log.info("wrote version %d of %s", version, self.path)

    def _write_files(self, df: DataFrame, write_id: str, prefix: str) -> list[str]:
        staging_dir = f"{self.path}/{_WORK_DIR}/{write_id}/new"
        leaf_dir = f"{prefix}{_WRITE_ID_COLUMN}={write_id}"
        if self.partition_by is None:
            df.write.parquet(f"{staging_dir}/{leaf_dir}")
            return [leaf_dir]
        df.withColumn(_WRITE_ID_COLUMN, lit(write_id)).write.partitionBy(
            self.partition_by, _WRITE_ID_COLUMN
        ).parquet(staging_dir)
        return files.glob(self.spark, staging_dir, f"{self.partition_by}=*/{leaf_dir}")


class LogTable(Table):
    """A log table partitioned by trace day, using a derived `day` column."""

    def __init__(self, spark: SparkSession, path: str, log: LogSpec):
        super().__init__(spark, path, partition_by="day")
        self.log = log

    def read(self) -> DataFrame:
        return super().read().drop("day")

    def read_days_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions for the days that occur in `df`. No other partition is scanned."""
        days = {str(day) for (day,) in df.select(self._day()).distinct().collect()}
        return self.read_partitions(days.__contains__).drop("day")

    def _day(self) -> Column:
        return least(
            greatest(period_index(self.log.time_column, self.log.day_length), lit(0)),
            lit(_MAX_DAY),
        )

    def _write(
        self,
        df: DataFrame,
        tag: str | None,
        should_keep: _KeepPredicate,
        prefix: str = "",
    ) -> None:
        super()._write(df.withColumn("day", self._day()), tag, should_keep, prefix)


class KeyedTable(Table):
    """A merge-on-read table with one row per key, where an update writes only the changed rows.

    Changes are appended to a hidden change log. `read` returns each key's latest version, or combines the
    versions with `merge` if provided. Every `max_writes` writes, and on `compact`, the changes are compacted
    into the base table, which is what other Parquet readers see.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        max_writes: int = 32,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.max_writes = max_writes
        self.merge = merge

    def read(self) -> DataFrame:
        return self.read_matching(None)

    def read_matching(self, keys_df: DataFrame | None) -> DataFrame:
        """Read the rows matching `keys_df`, which must contain only key columns. Only matching versions are merged."""
        manifest = self._manifest()
        versions = self._versions(manifest)
        if keys_df is not None:
            versions = versions.join(keys_df, keys_df.columns, "left_semi").select(
                versions.columns
            )
        return (
            self._current(versions)
            if len(manifest.folders) > 1
            else versions.drop(_TOMBSTONE_COLUMN, _WRITE_ID_COLUMN)
        )

    def upsert(
        self, df: DataFrame, removed: DataFrame | None = None, tag: str | None = None
    ) -> None:
        """Upsert `df` and delete the keys in `removed` in a single commit. The two must not share keys."""
        if not self._is_new(tag):
            return
        manifest = self._manifest()
        changes = df.withColumn(_TOMBSTONE_COLUMN, lit(False))
        if removed is not None:
            tombstones = removed.select(*self.keys, lit(True).alias(_TOMBSTONE_COLUMN))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        if not manifest.folders:
            self._write(df, tag, _keep_none)
        elif len(manifest.folders) < self.max_writes:
            self._write(changes, tag, _keep_all, _CHANGES_PREFIX)
        else:
            versioned_changes = changes.withColumn(
                _WRITE_ID_COLUMN, lit(f"{manifest.version + 1:010d}")
            )
            self._write(
                self._current(self._versions(manifest).unionByName(versioned_changes)),
                tag,
                _keep_none,
            )

    def compact(self, max_writes: int = 1) -> None:
        if len(self._manifest().folders) > max_writes:
            self._write(self.read(), self.last_tag(), _keep_none)

    def _versions(self, manifest: _Manifest) -> DataFrame:
        base_df = self._load(manifest, manifest.folders[:1]).withColumn(
            _TOMBSTONE_COLUMN, lit(False)
        )
        change_folders = manifest.folders[1:]
        return (
            base_df.unionByName(self._load(manifest, change_folders, _CHANGES_PREFIX))
            if change_folders
            else base_df
        )

    def _current(self, versions: DataFrame) -> DataFrame:
        if self.merge:
            return self.merge(versions.drop(_TOMBSTONE_COLUMN, _WRITE_ID_COLUMN))
        row = struct(*versions.drop(_WRITE_ID_COLUMN).columns)
        latest_df = (
            versions.groupBy(*self.keys)
            .agg(max_by(row, _WRITE_ID_COLUMN).alias("row"))
            .select("row.*")
        )
        return latest_df.filter(~col(_TOMBSTONE_COLUMN)).drop(_TOMBSTONE_COLUMN)
