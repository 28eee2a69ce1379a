"""Tests for streaming jobs with late data, multiple micro-batches, failures and restarts."""

import random
from collections import Counter
from pathlib import Path
from unittest import mock

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.support import (
    make_arrow_log,
    assert_matches_sql,
    assert_rows_equal,
    failing_writes,
    settings,
)
from tracewright.queries import live
from tracewright.sources.logs import MACHINE_EVENTS, TASK_EVENTS, TASK_USAGE, LogSpec
from tracewright.sources.readers import read_log, stream_log
from tracewright.sources.shards import stream_shards
from tracewright.streaming.history import BUCKETS_SETTING, HistoryTable
from tracewright.streaming.ingest import ShardIngest
from tracewright.streaming.machines import (
    EvictionContext,
    InterruptionBursts,
    MachineOutages,
    OverloadAlerts,
)
from tracewright.streaming.tasks import EvictionRates, TaskStateTracker
from tracewright.trace import (
    ADD,
    AFTER_TRACE_US,
    DAY_US,
    EVICT,
    FAIL,
    HOUR_US,
    REMOVE,
    SLOT_US,
)

JOBS = {
    "stream_eviction_rate": (EvictionRates, [TASK_EVENTS]),
    "stream_task_state": (TaskStateTracker, [TASK_EVENTS]),
    "stream_machine_outages": (MachineOutages, [MACHINE_EVENTS]),
    "stream_interruption_bursts": (InterruptionBursts, [TASK_EVENTS]),
    "stream_eviction_context": (EvictionContext, [TASK_EVENTS, TASK_USAGE]),
    "stream_overload_alerts": (OverloadAlerts, [TASK_USAGE]),
}


def write_landing_batch(landing_dir: Path, log: LogSpec, batch: pa.Table) -> None:
    log_dir = landing_dir / f"{log.name}.parquet"
    log_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(batch, log_dir / f"{len(list(log_dir.iterdir()))}.parquet")


def split_into_batches(trace_dir: str, log: LogSpec) -> list[pa.Table]:
    """Split a log into three roughly time-ordered batches and a small fourth batch of late rows.

    About 20% of rows are assigned regardless of event time to simulate out-of-order arrival.
    """
    table = pq.read_table(f"{trace_dir}/{log.name}.parquet").sort_by(log.time_column)
    rng = random.Random(0)
    batch_ids = [
        rng.choices([3 * index // len(table), rng.randrange(3), 3], [80, 19, 1])[0]
        for index in range(len(table))
    ]
    return [
        table.filter([assigned_id == batch_id for assigned_id in batch_ids])
        for batch_id in range(4)
    ]


@pytest.mark.parametrize("name", JOBS)
def test_result_matches_sql_after_every_batch_and_restart(
    spark, tangled, tmp_path, name
):
    job_cls, logs = JOBS[name]
    landing_dir = tmp_path / "landing"
    static_inputs = []
    if job_cls is OverloadAlerts:
        write_landing_batch(
            landing_dir,
            MACHINE_EVENTS,
            pq.read_table(f"{tangled}/machine_events.parquet"),
        )
        static_inputs.append(read_log(spark, str(landing_dir), MACHINE_EVENTS))

    def restart_job():
        job = job_cls(spark, f"{tmp_path}/job", *static_inputs)
        return job.catch_up(*(stream_log(spark, str(landing_dir), log) for log in logs))

    for batch_id, batches in enumerate(
        zip(*(split_into_batches(tangled, log) for log in logs))
    ):
        for log, batch in zip(logs, batches):
            write_landing_batch(landing_dir, log, batch)
        if batch_id == 1:
            with failing_writes("job/result"):
                restart_job()
        assert_matches_sql(restart_job(), name, landing_dir)


@pytest.mark.parametrize("name", list(JOBS)[2:])
def test_incremental_updates_match_sql_when_hot_groups_are_split(
    spark, split_hot_groups, tangled, tmp_path, name
):
    job_cls, logs = JOBS[name]
    for log in logs:
        table = pq.read_table(f"{tangled}/{log.name}.parquet")
        for batch in (table[40:], table[:40]):
            write_landing_batch(tmp_path, log, batch)
    job = job_cls(
        spark,
        f"{tmp_path}/job",
        *[read_log(spark, tangled, MACHINE_EVENTS)] * (job_cls is OverloadAlerts),
    )
    streams = (stream_log(spark, str(tmp_path), log, files_per_batch=1) for log in logs)
    assert_matches_sql(job.catch_up(*streams), name, tangled)


def test_history_is_compacted_and_reads_per_batch_are_bounded(spark, tmp_path):
    write_landing_batch(
        tmp_path,
        MACHINE_EVENTS,
        make_arrow_log(MACHINE_EVENTS, "machine_id cpu_capacity", [(1, 1.0)]),
    )
    columns = "machine_id job_id task_index start_us end_us mean_cpu"
    for hour in range(20):
        # Each batch contains rows for the current hour, one row that is hours late, and one row for hour 0.
        start_times = [hour * HOUR_US + slot * SLOT_US for slot in range(3, 9)] + [
            hour // 2 * HOUR_US + 5 * SLOT_US,
            0,
        ]
        rows = [(1, 1, hour, start, start + SLOT_US, 0.4) for start in start_times]
        write_landing_batch(
            tmp_path, TASK_USAGE, make_arrow_log(TASK_USAGE, columns, rows)
        )
    job = OverloadAlerts(
        spark, f"{tmp_path}/job", read_log(spark, str(tmp_path), MACHINE_EVENTS)
    )
    original_read_around = job.history.read_around
    file_counts_per_read = []

    def spy_read_around(*args):
        history_df = original_read_around(*args)
        file_counts_per_read.append(
            Counter(Path(path).parents[1].name for path in history_df.inputFiles())
        )
        return history_df

    with mock.patch.object(job.history, "read_around", spy_read_around):
        result = job.catch_up(
            stream_log(spark, str(tmp_path), TASK_USAGE, files_per_batch=1)
        )
    assert_matches_sql(result, "stream_overload_alerts", tmp_path)
    assert len(file_counts_per_read) == 19 and all(
        len(counts) <= 3 and max(counts.values()) <= 5
        for counts in file_counts_per_read
    )


def test_history_reads_prune_machine_buckets_after_bucket_count_changes(
    spark, tmp_path
):
    history = HistoryTable(spark, str(tmp_path), HOUR_US)
    df = spark.range(200).toDF("machine_id")
    for n_buckets in (4, 3):
        with settings(spark, {BUCKETS_SETTING: n_buckets}):
            history.append(df, lit("row"), lit(0), f"in {n_buckets}")
    history_df = history.read_around(df.where("machine_id = 7"), "row", lit(0), lit(0))
    assert history_df.where("machine_id = 7").count() == 2 and history_df.count() < 160


@pytest.mark.parametrize(
    "name",
    ["stream_eviction_rate", "stream_machine_outages", "stream_eviction_context"],
)
def test_invalid_csv_lines_are_quarantined_exactly_once_in_same_batch(
    spark, tmp_path, name
):
    job_cls, logs = JOBS[name]
    valid_lines = {
        MACHINE_EVENTS: "5,1,1,,,",
        TASK_EVENTS: "5,,1,0,1,2,,0,0,,,,",
        TASK_USAGE: "0,9,1,0,1" + "," * 15,
    }
    for log in logs:
        (tmp_path / log.name).mkdir()
        # The second line is deliberately malformed.
        (tmp_path / log.name / "a.csv").write_text(
            f"{valid_lines[log]}\n9,1,0,,n/a,\n\n"
        )
    job = job_cls(spark, f"{tmp_path}/job")
    streams = [stream_log(spark, str(tmp_path), log) for log in logs]
    with failing_writes("job/result"):
        job.catch_up(*streams)
    assert job.catch_up(*streams).count() == 1
    expected = [(f"file:{tmp_path}/{log.name}/a.csv", "9,1,0,,n/a,") for log in logs]
    assert_rows_equal(job.quarantine.read().select("file_path", "raw_text"), expected)


def test_streamed_archive_lines_preserve_source_file_paths(spark, tangled, tmp_path):
    with mock.patch.object(live, "scratch_folder", return_value=str(tmp_path)):
        live.stream_shard_ingest(spark, tangled)
    source_paths = set(pd.read_parquet(f"{tangled}/shard_lines.parquet").file_path)
    for output in ("task_events", "quarantine"):
        assert set() < set(pd.read_parquet(tmp_path / output).file_path) <= source_paths


@pytest.mark.parametrize("name", ["stream_eviction_rate", "stream_machine_outages"])
def test_batch_replay_is_idempotent_after_failure_before_checkpoint_commit(
    spark, tangled, tmp_path, name
):
    job_cls, (log,) = JOBS[name]

    class FailAfterStoreJob(job_cls):
        def store(self, batch, tag):
            super().store(batch, tag)
            if tag == "batch-1":
                raise InterruptedError("stopped by the test")

    for input_batch in split_into_batches(tangled, log):
        write_landing_batch(tmp_path, log, input_batch)
    stream = stream_log(spark, str(tmp_path), log, files_per_batch=1)
    with pytest.raises(Exception, match="stopped by the test"):
        FailAfterStoreJob(spark, f"{tmp_path}/job").catch_up(stream)
    assert_matches_sql(
        job_cls(spark, f"{tmp_path}/job").catch_up(stream), name, tmp_path
    )


def test_running_job_processes_new_csv_shards(spark, tmp_path):
    shard_dir = tmp_path / "machine_events"
    shard_dir.mkdir()
    job = MachineOutages(spark, f"{tmp_path}/job")
    query = job.start(
        stream_log(spark, str(tmp_path), MACHINE_EVENTS), every="100 milliseconds"
    )
    try:
        for name, line, expected_outage in (
            ("a.csv", "5,1,1,,,", (1, 5, None, None)),
            ("b.csv", "9,1,0,,,", (1, 5, 9, 4)),
        ):
            (tmp_path / name).write_text(line)
            (tmp_path / name).rename(shard_dir / name)
            # The first call may return based on a directory listing taken before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert_rows_equal(job.result(), [expected_outage])
    finally:
        query.stop()


def test_late_add_splits_outage_and_late_remove_updates_its_start(spark, tmp_path):
    def process_batch(*events):
        write_landing_batch(
            tmp_path,
            MACHINE_EVENTS,
            make_arrow_log(MACHINE_EVENTS, "machine_id ts_us event_type", events),
        )
        outages = MachineOutages(spark, f"{tmp_path}/job").catch_up(
            stream_log(spark, str(tmp_path), MACHINE_EVENTS)
        )
        return outages.select("down_us", "up_us")

    later_us = 3 * DAY_US
    assert_rows_equal(
        process_batch((1, 10, REMOVE), (1, later_us + 30, REMOVE)), [(10, None)]
    )
    assert_rows_equal(
        process_batch((1, later_us + 20, ADD)),
        [(10, later_us + 20), (later_us + 30, None)],
    )
    assert_rows_equal(
        process_batch((1, 5, REMOVE)), [(5, later_us + 20), (later_us + 30, None)]
    )
    assert_rows_equal(process_batch(), [(5, later_us + 20), (later_us + 30, None)])


def test_late_events_complete_and_merge_bursts(spark, tmp_path):
    def process_batch(*timestamps):
        rows = [(1, ts_us, 1, 0, FAIL) for ts_us in timestamps]
        write_landing_batch(
            tmp_path,
            TASK_EVENTS,
            make_arrow_log(
                TASK_EVENTS, "machine_id ts_us job_id task_index event_type", rows
            ),
        )
        job = InterruptionBursts(spark, f"{tmp_path}/job", gap_us=10)
        return job.catch_up(stream_log(spark, str(tmp_path), TASK_EVENTS)).select(
            "first_us", "last_us"
        )

    assert_rows_equal(process_batch(10, 20, 30, 50, 60), [(10, 30)])
    assert_rows_equal(process_batch(70), [(10, 30), (50, 70)])
    assert_rows_equal(process_batch(40), [(10, 70)])


def test_evictions_join_usage_windows_regardless_of_arrival_order(spark, tmp_path):
    def process_batch(eviction_times, usage_windows):
        rows = [(1, 1, 0, EVICT, ts_us) for ts_us in eviction_times]
        write_landing_batch(
            tmp_path,
            TASK_EVENTS,
            make_arrow_log(
                TASK_EVENTS, "machine_id job_id task_index event_type ts_us", rows
            ),
        )
        rows = [(1, 2, *window) for window in usage_windows]
        write_landing_batch(
            tmp_path,
            TASK_USAGE,
            make_arrow_log(
                TASK_USAGE, "machine_id job_id task_index start_us end_us", rows
            ),
        )
        streams = (
            stream_log(spark, str(tmp_path), log) for log in (TASK_EVENTS, TASK_USAGE)
        )
        return (
            EvictionContext(spark, f"{tmp_path}/job")
            .catch_up(*streams)
            .select("ts_us", "n_tasks")
        )

    later_us = 5 * DAY_US
    assert_rows_equal(process_batch([50], []), [])
    assert_rows_equal(
        process_batch([], [(0, 0, AFTER_TRACE_US), (1, 50, 60)]), [(50, 1)]
    )
    assert_rows_equal(process_batch([later_us], []), [(50, 1), (later_us, 1)])
    assert_rows_equal(
        process_batch([], [(0, 40, 60), (2, 49, 51)]), [(50, 2), (later_us, 1)]
    )


def test_shards_are_ingested_exactly_once_after_failure_between_table_writes(
    spark, tmp_path
):
    def write_shard(name: str, text: str) -> None:
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)

    def restart_job():
        return ShardIngest(spark, f"{tmp_path}/job").catch_up(
            stream_shards(spark, f"{tmp_path}/landing")
        )

    # The "oops" line and the file with an unknown log type are deliberately invalid and should be rejected.
    write_shard("monday/machine_events/a.csv", "3,1,0,,,\n\n3,1,0,,,\noops\n")
    restart_job()
    write_shard("tuesday/machine_events/b.csv", "9,1,1,,,\n4,2,0,,,\n")
    write_shard("tuesday/machine_meta/c.csv", "m_1,7,,,,,\n")
    write_shard("tuesday/notes/d.csv", "hello\n")
    with failing_writes("job/machine_meta"):
        restart_job()
    assert_rows_equal(
        restart_job().drop("file_path"),
        [
            ("machine_events", 2, 1, 3, 3),
            ("machine_events", 2, 0, 4, 9),
            ("machine_meta", 1, 0, 7, 7),
            ("notes", 0, 1, None, None),
        ],
    )
    assert read_log(spark, f"{tmp_path}/job", MACHINE_EVENTS).count() == 4
