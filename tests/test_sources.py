"""Tests for shard readers, line validation, table storage and scratch directories."""

import gzip
import itertools
from unittest import mock

import pandas as pd
import pytest

from tests.support import assert_rows_equal, failing_writes, make_df, settings
from tracewright.sources import files
from tracewright.sources.logs import MACHINE_EVENTS, MACHINE_META
from tracewright.sources.readers import read_csv, read_log
from tracewright.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_folder,
    scratch_scope,
)
from tracewright.sources.shards import read_shards
from tracewright.sources.tables import KeyedTable, Table
from tracewright.sources.validation import find_invalid_lines

# Deliberately malformed machine event lines, mapped to the expected rejection reason and invalid column.
BAD_LINES = {
    "1,2,0,p,0.5": ("field_count", None),
    "1,2,0,p,0.5,0.5,": ("field_count", None),
    '1,2,0,"p,q",0.5,0.5': ("field_count", None),
    " ": ("field_count", None),
    "1.0,2,0,p,0.5,0.5": ("bad_number", "ts_us"),
    "9223372036854775808,2,0,p,,": ("bad_number", "ts_us"),
    "1, 2,x,p,0.5,0.5": ("bad_number", "machine_id"),
    "1,2,2147483648,p,0.5,0.5": ("bad_number", "event_type"),
    "1,2,0,p,NaN,0.5": ("bad_number", "cpu_capacity"),
    "1,2,0,p,0.5,1e400": ("bad_number", "mem_capacity"),
    ",2,0,p,0.5,1d": ("bad_number", "mem_capacity"),
    "1,,,p,0.5,0.5": ("missing_required", "machine_id"),
}


def test_invalid_lines_report_first_error_and_leftmost_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "\n".join([*BAD_LINES, "", "+9223372036854775807,-0,007,,.5,5.875E+7"])
    )
    invalid_df = find_invalid_lines(
        read_shards(spark, str(tmp_path), MACHINE_EVENTS)
    ).select("raw_text", "reason", "column_name")
    assert_rows_equal(invalid_df, [(text, *error) for text, error in BAD_LINES.items()])


def test_invalid_line_raises_in_strict_mode_and_is_skipped_otherwise(spark, tmp_path):
    (tmp_path / "a.csv").write_text("1,2,0,p,,\n3,4\n")
    assert_rows_equal(
        read_csv(spark, str(tmp_path), MACHINE_EVENTS, strict=False),
        [(1, 2, 0, "p", None, None)],
    )
    with pytest.raises(
        Exception, match=r"bad machine_events line \(field_count\) in .*a.csv: 3,4"
    ):
        read_csv(spark, str(tmp_path), MACHINE_EVENTS).where("event_type = 0").count()


def test_text_is_preserved_regardless_of_line_endings_or_compression(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'm_1,5,007, "r\\1 ,,,a\rb\r\n')
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress("#m_é,6,,,1,2,集".encode()))
    assert_rows_equal(
        read_csv(spark, str(tmp_path), MACHINE_META),
        [
            ("m_1", 5, "007", ' "r\\1 ', None, None, "a\rb"),
            ("#m_é", 6, None, None, 1, 2.0, "集"),
        ],
    )


def test_read_csv_accepts_file_directory_glob_or_list(spark, tmp_path):
    (tmp_path / "deep").mkdir()
    for index, name in enumerate(["s0.csv", "s1.csv", "deep/t.csv"]):
        (tmp_path / name).write_text(f"{index},1,0,,,\n")

    def read_timestamps(paths) -> list[int]:
        return sorted(
            row.ts_us for row in read_csv(spark, paths, MACHINE_EVENTS).collect()
        )

    assert read_timestamps(f"{tmp_path}/s1.csv") == [1]
    assert read_timestamps(str(tmp_path)) == [0, 1, 2]
    assert read_timestamps(f"{tmp_path}/s*.csv") == [0, 1]
    assert read_timestamps([f"{tmp_path}/s0.csv", f"{tmp_path}/deep"]) == [0, 2]


def test_missing_log_error_includes_log_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="machine_meta"):
        read_log(spark, str(tmp_path), MACHINE_META)


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_failed_write_leaves_table_unchanged(spark, tmp_path, partition_by):
    table = Table(spark, str(tmp_path), partition_by)
    first_df, second_df = (
        make_df(spark, "day long, x long", rows)
        for rows in ([(1, 1), (2, 2)], [(2, 3)])
    )
    with failing_writes(table.path):
        table.replace(first_df)
    assert not table.exists()

    table.replace(first_df)
    with failing_writes(table.path):
        table.append(second_df)
    assert_rows_equal(table.read(), [(1, 1), (2, 2)])

    table.append(second_df)
    assert_rows_equal(table.read(), [(1, 1), (2, 2), (2, 3)])
    assert_rows_equal(table.read_last_write(), [(2, 3)])


def test_replace_does_not_delete_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's file")
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(2))
    names_before = {path.name for path in tmp_path.rglob("*")}
    table.replace(spark.range(5, 6))
    assert_rows_equal(table.read(), [(5,)])
    assert (
        names_before <= {path.name for path in tmp_path.rglob("*")}
        and (tmp_path / "notes.txt").exists()
    )
    assert_rows_equal(spark.read.parquet(*table.unused_folders()), [(0,), (1,)])


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_direct_parquet_read_has_no_duplicates_after_rerun_or_failure(
    spark, tmp_path, partition_by
):
    table = Table(spark, str(tmp_path), partition_by)
    df = make_df(spark, "day long, x long", [(1, 1), (2, 2)])

    def read_visible_values() -> list[int]:
        assert spark.read.schema("x long").parquet(table.path).count() == len(
            pdf := pd.read_parquet(tmp_path)
        )
        return sorted(pdf.get("x", []))

    table.replace(df)
    table.replace(df)
    with failing_writes(table.path):
        table.replace(df)
    assert read_visible_values() == [1, 2]

    original_move = files.move
    call_counter = itertools.count()

    def fail_after_first_move(*args) -> None:
        if next(call_counter):
            raise InterruptedError("stopped by the test")
        original_move(*args)

    with mock.patch.object(files, "move", fail_after_first_move), pytest.raises(
        InterruptedError
    ):
        table.replace(df)
    assert read_visible_values() in ([], [2])
    assert_rows_equal(table.read(), [(1, 1), (2, 2)])
    assert read_visible_values() == [1, 2]


def test_append_is_skipped_when_tag_matches_last_write(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for tag in ("a", "a", "b", "b"):
        table.append(spark.range(1), tag)
    assert table.read().count() == 2


def test_upsert_keeps_latest_row_per_key_across_compactions(spark, tmp_path):
    table, expected = KeyedTable(spark, str(tmp_path), ["key"], max_writes=2), {}
    for step, (upserted_keys, deleted_keys) in enumerate(
        [([1, 2, None], []), ([2, 3], [1]), ([None], [3]), ([1], []), ([], [None])]
    ):
        table.upsert(
            make_df(
                spark, "key long, step long", [(key, step) for key in upserted_keys]
            ),
            removed=make_df(spark, "key long", [(key,) for key in deleted_keys]),
        )
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | dict.fromkeys(upserted_keys, step)
        assert_rows_equal(table.read(), expected.items())
        assert pd.read_parquet(tmp_path).key.is_unique
    assert len(table.unused_folders()) == 4


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    with settings(spark, allow_core_confs), settings(
        spark, {CHECKPOINT_SETTING: tmp_path}
    ):
        materialized_df = materialize(spark.range(3))
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())
    assert materialized_df.count() == 3


def test_scratch_scope_cleans_up_only_its_own_directories(spark):
    dir_before = scratch_folder(spark)
    with scratch_scope():
        dir_in_scope = scratch_folder(spark)
        assert files.exists(spark, dir_in_scope)
    dir_after = scratch_folder(spark)
    assert [
        files.exists(spark, path) for path in (dir_before, dir_in_scope, dir_after)
    ] == [True, False, True]
