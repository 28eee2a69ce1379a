"""Test the batch jobs that write output: idempotency, write failures and recovery."""

from functools import partial
from pathlib import Path
from unittest import mock

import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.support import assert_matches_sql, assert_rows_equal, failing_writes
from tracewright.cli import main
from tracewright.jobs.deliveries import MachineStateTable, merge_delivery
from tracewright.jobs.impact import delivery_impact_report
from tracewright.jobs.ingest import (
    BadLineError,
    find_bad_lines,
    ingest_log,
    quarantine_bad_lines,
)
from tracewright.jobs.report import run_report
from tracewright.jobs.subtrace import extract_subtrace
from tracewright.jobs.usage_series import store_usage_series
from tracewright.jobs.usage_store import read_usage_days, store_usage_by_day
from tracewright.plans import load
from tracewright.queries import catalog, loading
from tracewright.sources.logs import LOGS, MACHINE_EVENTS, TASK_EVENTS, TASK_USAGE
from tracewright.sources.readers import read_archived_lines, read_log
from tracewright.sources.shards import read_shards
from tracewright.sources.tables import LogTable, Table
from tracewright.trace import DAY_US


@pytest.fixture
def sample(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture
def delivery(sample, tmp_path) -> Path:
    """Write the sample's archived lines to shard files under their original names."""
    lines = pd.read_parquet(f"{sample}/shard_lines.parquet").sort_values("line_no")
    for name, raw_lines in lines.groupby("file_path").raw_text:
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{line}\n" for line in raw_lines), encoding="utf-8")
    return tmp_path / "in"


def write_shards(base_dir: Path, contents: dict[str, str]) -> list[str]:
    for name, text in contents.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_text(text)
    return [str(base_dir / name) for name in contents]


def get_file_mtimes(base_dir: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in base_dir.rglob("*") if path.is_file()
    }


def test_ingest_overwrites_outputs_and_strict_failure_preserves_table(spark, tmp_path):
    shard = tmp_path / "shard.csv"
    output_dir = str(tmp_path / "out")
    # The second line is deliberately truncated.
    shard.write_text("1,7,0,,,\n2,7\n1,7,0,,,\n")
    for _ in range(2):
        assert ingest_log(spark, MACHINE_EVENTS, str(shard), output_dir).count() == 2
    quarantine = Table(spark, f"{output_dir}/quarantine/machine_events")
    assert_rows_equal(
        quarantine.read().select("file_path", "raw_text"), [(f"file:{shard}", "2,7")]
    )

    shard.write_text("5,7,0,,,\n2,7\n")
    with pytest.raises(BadLineError, match="2,7"):
        ingest_log(spark, MACHINE_EVENTS, str(shard), output_dir, strict=True)
    assert_rows_equal(
        read_log(spark, output_dir, MACHINE_EVENTS).select("ts_us"), [(1,), (1,)]
    )

    shard.write_text("5,7,0,,,\n")
    assert_rows_equal(
        ingest_log(spark, MACHINE_EVENTS, str(shard), output_dir, strict=True).select(
            "ts_us"
        ),
        [(5,)],
    )
    assert quarantine.read().isEmpty()


def test_quarantine_is_partitioned_by_log(spark, tangled, tmp_path):
    quarantine_bad_lines(read_archived_lines(spark, tangled), str(tmp_path))
    assert {path.name for path in tmp_path.glob("log=*")} == {
        f"log={name}" for name in (*LOGS, "unknown")
    }


def test_merge_is_idempotent_after_partial_delivery_and_write_failure(
    spark, tangled, tmp_path
):
    target = LogTable(spark, f"{tmp_path}/target", TASK_EVENTS)
    quarantine = Table(spark, f"{tmp_path}/bad")
    target.replace(read_log(spark, tangled, TASK_EVENTS))
    lines_df = read_archived_lines(spark, tangled)
    merge_delivery(
        target, lines_df.where(col("file_path").contains("00002")), quarantine
    )
    with failing_writes(target.path):
        merge_delivery(target, lines_df, quarantine)
    for _ in range(2):
        assert_matches_sql(
            merge_delivery(target, lines_df, quarantine),
            "merge_task_event_delivery",
            tangled,
        )
    assert_rows_equal(
        quarantine.read(), find_bad_lines(lines_df, TASK_EVENTS).collect()
    )


def test_merge_reads_only_affected_day_partitions(spark, tangled, tmp_path):
    target = LogTable(spark, f"{tmp_path}/target", MACHINE_EVENTS)
    target.replace(read_log(spark, tangled, MACHINE_EVENTS))
    for path in (tmp_path / "target/day=1").rglob("*.parquet"):
        path.write_text("made unreadable for the test")
    shard_paths = write_shards(tmp_path, {"a.csv": f"0,99,0,,,\n{2 * DAY_US},99,1,,,"})
    merge_delivery(
        target,
        read_shards(spark, shard_paths, MACHINE_EVENTS),
        Table(spark, f"{tmp_path}/bad"),
    )
    assert target.read_last_write().count() == 2


@pytest.mark.parametrize("job", ["merge", "upsert"])
def test_bad_lines_are_quarantined_once_per_delivered_file(
    spark, tangled, tmp_path, job
):
    target = LogTable(spark, f"{tmp_path}/target", MACHINE_EVENTS)
    quarantine = Table(spark, f"{tmp_path}/bad")
    target.replace(read_log(spark, tangled, MACHINE_EVENTS))
    run_job = (
        partial(merge_delivery, target)
        if job == "merge"
        else MachineStateTable(spark, f"{tmp_path}/now").apply_delivery
    )

    def deliver_shard(name: str, text: str) -> list[str]:
        run_job(
            read_shards(spark, write_shards(tmp_path, {name: text}), MACHINE_EVENTS),
            quarantine,
        )
        return sorted(row.raw_text for row in quarantine.read().collect())

    deliver_shard("x.csv", "bad x")
    assert (
        deliver_shard("y.csv", "bad y")
        == deliver_shard("y.csv", "bad y")
        == ["bad x", "bad y"]
    )
    assert deliver_shard("x.csv", "1,1,0,,,") == ["bad y"]


@pytest.mark.parametrize("log_name", LOGS)
def test_archived_lines_are_loaded_or_quarantined_with_original_paths(
    spark, tangled, tmp_path, log_name
):
    with mock.patch.object(loading, "scratch_folder", return_value=str(tmp_path)):
        n_loaded = catalog()[f"ingest_{log_name}"](spark, tangled).count()
    lines = pd.read_parquet(f"{tangled}/shard_lines.parquet").query(
        "log_name == @log_name and raw_text != ''"
    )
    rejected = pd.read_parquet(tmp_path / "quarantine" / log_name)
    assert 0 < len(rejected) == len(rejected.merge(lines)) == len(lines) - n_loaded


def test_machine_state_upsert_handles_out_of_order_deliveries_replays_and_failures(
    spark, tangled, tmp_path
):
    state = MachineStateTable(spark, f"{tmp_path}/current")
    quarantine = Table(spark, f"{tmp_path}/bad")
    lines_df = read_archived_lines(spark, tangled)
    events_df = read_log(spark, tangled, MACHINE_EVENTS)
    state.apply_delivery(lines_df, quarantine)
    with failing_writes(state.table.path):
        state.apply_events(events_df)
    state.apply_events(events_df)
    state.apply_delivery(lines_df, quarantine)
    assert_matches_sql(state.read(), "upsert_machine_state", tangled)


def test_overwriting_one_day_preserves_other_partitions(spark, tangled, tmp_path):
    usage_df = read_log(spark, tangled, TASK_USAGE)
    store_usage_by_day(usage_df, str(tmp_path))
    assert sorted(path.name for path in tmp_path.glob("day=*")) == [
        "day=0",
        "day=1",
        "day=2",
    ]
    mtimes_before = get_file_mtimes(tmp_path / "day=0") | get_file_mtimes(
        tmp_path / "day=2"
    )

    is_day_one = col("start_us").between(DAY_US, 2 * DAY_US - 1)
    corrected_df = usage_df.where(is_day_one & (col("job_id") == 7))
    with failing_writes(str(tmp_path)):
        store_usage_by_day(corrected_df, str(tmp_path))
    assert [
        row.day for row in store_usage_by_day(corrected_df, str(tmp_path)).collect()
    ] == [1]

    assert (
        get_file_mtimes(tmp_path / "day=0") | get_file_mtimes(tmp_path / "day=2")
        == mtimes_before
    )
    expected_df = usage_df.where(~is_day_one).union(corrected_df).distinct()
    assert_rows_equal(
        read_usage_days(spark, str(tmp_path), 0, 2), expected_df.collect()
    )
    assert all(
        "day=1" in path
        for path in read_usage_days(spark, str(tmp_path), 1, 1).inputFiles()
    )


def test_report_fails_fast_on_unknown_analysis(spark, tmp_path):
    with pytest.raises(ValueError, match="no_such_analysis"):
        run_report(
            spark,
            f"{tmp_path}/absent",
            f"{tmp_path}/out",
            ["capacity_loss", "no_such_analysis"],
        )
    assert not any(tmp_path.iterdir())


def test_report_resumes_only_unfinished_analysis(spark, sample, delivery, tmp_path):
    output_dir = tmp_path / "out"
    with failing_writes("results/job_locality"):
        run_report(spark, str(delivery), str(output_dir))
    assert not Table(spark, f"{output_dir}/results/job_locality").exists()
    mtimes_before = get_file_mtimes(output_dir)

    assert_matches_sql(
        run_report(spark, str(delivery), str(output_dir)), "trace_report", sample
    )
    changed_files = get_file_mtimes(output_dir).items() - mtimes_before.items()
    assert changed_files and all(
        "job_locality" in path.parts for path, _ in changed_files
    )


def test_report_reads_only_required_logs_and_detects_new_shards(
    spark, delivery, tmp_path
):
    def count_machines() -> float:
        return (
            run_report(
                spark, str(delivery), f"{tmp_path}/out", ["cpu_capacity_histogram"]
            )
            .first()
            .headline
        )

    count_before = count_machines()
    assert {path.name for path in (tmp_path / "out/logs").iterdir()} == {
        "machine_events",
        "quarantine",
    }
    (delivery / "machine_events").mkdir()
    (delivery / "machine_events/late.csv").write_text("5,-1,0,p,0.5,0.5\n")
    assert count_machines() == count_before + 1


def test_report_loads_nested_shards_and_quarantines_bad_lines(spark, tmp_path, caplog):
    # The "oops" line and the file from an unknown log are deliberately invalid.
    shards = {
        "machine_events/a.csv": "1,1,0,,0.5,\noops",
        "machine_events/day2/b.csv": "1,2,0,,0.5,",
        "misc/c": "?",
    }
    write_shards(tmp_path / "in", shards)
    report_df = run_report(
        spark,
        f"{tmp_path}/in",
        f"{tmp_path}/out",
        ["cpu_capacity_histogram", "machine_size_density"],
    )
    assert_rows_equal(
        report_df, [("cpu_capacity_histogram", 5, 2), ("machine_size_density", 0, None)]
    )
    quarantined = {
        path.name: list(pd.read_parquet(path).raw_text)
        for path in (tmp_path / "out/logs/quarantine").iterdir()
    }
    assert quarantined == {
        "machine_events": ["oops"],
        "machine_meta": [],
        "unknown": ["?"],
    }
    assert "no shard of machine_meta" in caplog.text


def test_report_accepts_paths_per_log_and_fails_when_path_has_no_files(spark, tmp_path):
    write_shards(
        tmp_path, {"fleet/deep/a.txt": "1,1,0,,0.5,", "merged.csv": "1,2,0,,0.5,"}
    )
    (tmp_path / "hollow").mkdir()

    def run_with_paths(*names: str):
        paths = {"machine_events": [f"{tmp_path}/{name}" for name in names]}
        return run_report(spark, paths, f"{tmp_path}/out", ["cpu_capacity_histogram"])

    assert run_with_paths("fleet", "m*.csv").first().headline == 2
    for name in ("hollow", "absent", "x*.csv"):
        with pytest.raises(FileNotFoundError):
            run_with_paths("fleet", name)


def test_impact_report_recovers_from_write_failure_without_modifying_trace(
    spark, tangled, tmp_path, caplog
):
    paths = {"machine_events": write_shards(tmp_path, {"a": "1,-1,0,,0.5,\n" * 2})}
    mtimes_before = get_file_mtimes(Path(tangled))
    with failing_writes("added/machine_meta"):
        delivery_impact_report(spark, tangled, paths, f"{tmp_path}/out")
    report = (
        delivery_impact_report(spark, tangled, paths, f"{tmp_path}/out")
        .toPandas()
        .set_index("analysis")
    )
    deltas = report.headline_after - report.headline_before
    assert (
        deltas["cpu_capacity_histogram"] == 1
        and list(deltas[report.n_added == 0]) == [0] * 8
    )
    assert len(pd.read_parquet(tmp_path / "out/added/machine_events")) == 1
    assert (
        get_file_mtimes(Path(tangled)) == mtimes_before
        and "no shard of task_usage" in caplog.text
    )


def test_impact_report_computes_shared_steps_once_with_nulls_and_duplicates(
    spark, tangled, tmp_path, monkeypatch
):
    # Synthetic input: a duplicated line, and an eviction with a null machine_id and scheduling_class.
    lines = "5,,-7,0,1,1,,2,3,,,,\n" * 2 + "6,,-7,1,,2,,,3,,,,\n"
    paths = {"task_events": write_shards(tmp_path, {"a": lines})}
    output_dir = tmp_path / "out"
    original_replace, input_files = Table.replace, {}

    def spy_replace(table: Table, rows, tag=None) -> None:
        input_files[table.path] = rows.inputFiles()
        original_replace(table, rows, tag)

    monkeypatch.setattr(Table, "replace", spy_replace)
    monkeypatch.setattr(load, "groups_of", mock.Mock(wraps=load.groups_of))
    delivery_impact_report(spark, tangled, paths, str(output_dir))
    assert load.groups_of.call_count == 1

    added_df = Table(spark, f"{output_dir}/added/task_events").read()
    merged_dir = tmp_path / "merged"
    assert added_df.count() == 2
    for log in LOGS.values():
        log_df = read_log(spark, tangled, log)
        (log_df.unionByName(added_df) if log is TASK_EVENTS else log_df).write.parquet(
            f"{merged_dir}/{log.name}.parquet"
        )
    for phase, trace_dir in [("before", tangled), ("after", merged_dir)]:
        for name in (
            "scheduling_class_distribution",
            "eviction_rate_by_class",
            "usage_by_event_count",
        ):
            assert_matches_sql(
                Table(spark, f"{output_dir}/{phase}/{name}").read(), name, trace_dir
            )
            reads_logs = any(
                tangled in path for path in input_files[f"{output_dir}/{phase}/{name}"]
            )
            assert reads_logs == (name == "usage_by_event_count")


def test_subtrace_is_queryable_and_overwritten_on_rerun(spark, tangled, tmp_path):
    extract_subtrace(spark, tangled, str(tmp_path), share=0.3)
    extract_subtrace(spark, tangled, str(tmp_path), share=1)
    assert_matches_sql(
        catalog()["requested_vs_used"](spark, str(tmp_path)),
        "requested_vs_used",
        tangled,
    )
    assert (
        len(pd.read_parquet(tmp_path / "task_usage"))
        == read_log(spark, tangled, TASK_USAGE).count()
    )


def test_usage_series_quarantines_invalid_windows_once(spark, tangled, tmp_path):
    usage_df = read_log(spark, tangled, TASK_USAGE)
    row_counts = [
        store_usage_series(usage_df, str(tmp_path), max_gap_slots).count()
        for max_gap_slots in (2, 0)
    ]
    assert row_counts[0] > row_counts[1] == len(pd.read_parquet(tmp_path / "series"))
    assert (
        len(pd.read_parquet(tmp_path / "quarantine"))
        == usage_df.where("end_us <= start_us").count()
    )


def test_cli_loads_and_queries_shards(spark, delivery, tmp_path, capsys):
    def run_cli(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    trace_dir = tmp_path / "trace"
    shard_glob = f"{delivery}/*/machine_events"
    quarantine_dir = tmp_path / "bad"
    assert "capacity_loss" in run_cli("list")
    assert "present" in run_cli("inventory", delivery)
    assert "platform_id" in run_cli("ingest", "machine_events", trace_dir, shard_glob)
    assert "platform_id" in run_cli(
        "merge", "machine_events", trace_dir, shard_glob, "--quarantine", quarantine_dir
    )
    assert "online" in run_cli(
        "machine-state", tmp_path / "state", shard_glob, "--quarantine", quarantine_dir
    )
    assert "down_us" in run_cli(
        "stream", "machine_outages", next(delivery.iterdir()), tmp_path / "outages"
    )
    run_cli(
        "query", "cpu_capacity_histogram", trace_dir, "--output", tmp_path / "result"
    )
    assert len(pd.read_parquet(tmp_path / "result")) == 5
    assert "0.125" in run_cli(
        "query", "cpu_capacity_histogram", trace_dir, "--set", "edges=[0, 0.125, 1]"
    )
    assert "capacity_loss" in run_cli(
        "report",
        f"machine_events={shard_glob}",
        tmp_path / "report",
        "--only",
        "capacity_loss",
    )
    with pytest.raises(SystemExit, match="no task_events log"):
        run_cli("query", "task_runs", trace_dir)
