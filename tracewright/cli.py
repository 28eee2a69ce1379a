"""Command-line interface with one subcommand per job type."""

import argparse
import json
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tracewright.jobs.deliveries import (
    MachineStateTable,
    merge_delivery,
    shard_inventory,
)
from tracewright.jobs.impact import delivery_impact_report
from tracewright.jobs.ingest import ingest_log
from tracewright.jobs.report import ANALYSES, run_report
from tracewright.jobs.subtrace import extract_subtrace
from tracewright.jobs.usage_series import store_usage_series
from tracewright.jobs.usage_store import store_usage_by_day
from tracewright.queries import catalog
from tracewright.session import build_session
from tracewright.sources.logs import LOGS, MACHINE_EVENTS, TASK_EVENTS, TASK_USAGE
from tracewright.sources.readers import read_log, stream_log
from tracewright.sources.shards import DeliverySource, read_shards, stream_shards
from tracewright.sources.tables import LogTable, Table
from tracewright.streaming.ingest import ShardIngest
from tracewright.streaming.machines import (
    EvictionContext,
    InterruptionBursts,
    MachineOutages,
    OverloadAlerts,
)
from tracewright.streaming.tasks import EvictionRates, TaskStateTracker

# Streaming job name -> (job class, streaming input logs, static input logs).
_STREAMS = {
    "eviction_rate": (EvictionRates, [TASK_EVENTS], []),
    "task_state": (TaskStateTracker, [TASK_EVENTS], []),
    "machine_outages": (MachineOutages, [MACHINE_EVENTS], []),
    "interruption_bursts": (InterruptionBursts, [TASK_EVENTS], []),
    "eviction_context": (EvictionContext, [TASK_EVENTS, TASK_USAGE], []),
    "overload_alerts": (OverloadAlerts, [TASK_USAGE], [MACHINE_EVENTS]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in catalog().items():
            print(f"{name:32}{query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tracewright").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    try:
        args.run(spark, args).show(args.rows, truncate=False)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        raise SystemExit(f"tracewright: {error}") from error


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of the listed queries on a trace folder."""
    result = catalog()[args.name](spark, args.trace, **dict(args.set))
    if not args.output:
        return result
    result.write.parquet(args.output)
    return spark.read.parquet(args.output)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the standard analyses on CSV shards, or resume an interrupted run."""
    return run_report(
        spark, _parse_delivery_source(args.delivery), args.output, args.only
    )


def _run_impact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show how a delivery would change the standard analyses of a trace folder."""
    return delivery_impact_report(
        spark, args.trace, _parse_delivery_source(args.delivery), args.output
    )


def _run_extract(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write a sample of a trace's jobs, with their machines, to a new trace folder."""
    return extract_subtrace(spark, args.trace, args.output, args.share)


def _run_usage_series(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Resample a trace folder's usage into five-minute time series and store them."""
    return store_usage_series(
        read_log(spark, args.trace, TASK_USAGE), args.output, args.max_gap_slots
    )


def _run_inventory(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check that a delivery has all its shards."""
    return shard_inventory(read_shards(spark, args.delivery)).orderBy(
        "state", "folder", "shard_no"
    )


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load one log's CSV shards into a trace folder, overwriting that log."""
    return ingest_log(spark, LOGS[args.log], args.shards, args.trace, args.strict)


def _merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append new rows from additional shards to a previously ingested log."""
    log = LOGS[args.log]
    target = LogTable(spark, f"{args.trace}/{log.name}", log)
    return merge_delivery(
        target, read_shards(spark, args.shards, log), Table(spark, args.quarantine)
    )


def _run_machine_state(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Create or update the table of current machine states from machine event shards."""
    state_table = MachineStateTable(spark, args.output)
    state_table.apply_delivery(
        read_shards(spark, args.shards, MACHINE_EVENTS), Table(spark, args.quarantine)
    )
    return state_table.read()


def _run_store_usage(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store a trace folder's usage log partitioned by day."""
    return store_usage_by_day(
        read_log(spark, args.trace, TASK_USAGE), args.output
    ).orderBy("day")


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Start or resume a streaming job on the files that land in a folder."""
    if args.name == "shard_ingest":
        job = ShardIngest(spark, args.output)
        streams = [stream_shards(spark, args.source)]
    else:
        job_cls, streaming_logs, static_logs = _STREAMS[args.name]
        job = job_cls(
            spark,
            args.output,
            *(read_log(spark, args.source, log) for log in static_logs),
            **dict(args.set),
        )
        streams = [stream_log(spark, args.source, log) for log in streaming_logs]
    if args.every:
        job.start(*streams, every=args.every).awaitTermination()
        return job.result()
    return job.catch_up(*streams)


def _parse_delivery_source(sources: Sequence[str]) -> DeliverySource:
    """Parse a single delivery folder or any number of LOG=PATH arguments."""
    if len(sources) == 1 and (
        "=" not in sources[0] or sources[0].partition("=")[0] not in LOGS
    ):
        return sources[0]
    paths_by_log = {}
    for name, _, path in (source.partition("=") for source in sources):
        paths_by_log.setdefault(name, []).append(path)
    return paths_by_log


def _parse_parameter(assignment: str) -> tuple[str, object]:
    """Parse NAME=VALUE, decoding the value as JSON and falling back to the raw string."""
    name, value = assignment.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tracewright", description="Analytics for compute-cluster traces."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="number of result rows to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    query = add_command("query", _run_query)
    query.add_argument("name", choices=catalog(), metavar="name")
    query.add_argument("trace")
    query.add_argument("--output", help="a new folder for the whole result, as Parquet")

    report = add_command("report", _run_report)
    impact = add_command("impact", _run_impact)
    impact.add_argument("trace")
    for report_command in (report, impact):
        report_command.add_argument(
            "delivery", nargs="+", help="a delivery folder, or any number of LOG=PATH"
        )
        report_command.add_argument("output")
    report.add_argument(
        "--only",
        nargs="+",
        choices=ANALYSES,
        default=(),
        metavar="NAME",
        help="any of %(choices)s",
    )

    add_command("inventory", _run_inventory).add_argument("delivery")

    ingest = add_command("ingest", _run_ingest)
    merge = add_command("merge", _merge)
    for load_command in (ingest, merge):
        load_command.add_argument("log", choices=LOGS)
        load_command.add_argument("trace")
    ingest.add_argument("--strict", action="store_true", help="fail on a bad line")

    state = add_command("machine-state", _run_machine_state)
    state.add_argument("output")
    for load_command in (ingest, merge, state):
        load_command.add_argument(
            "shards", nargs="+", help="files, folders or patterns"
        )
    for load_command in (merge, state):
        load_command.add_argument(
            "--quarantine", required=True, help="table that collects the bad lines"
        )

    extract = add_command("extract", _run_extract)
    series = add_command("usage-series", _run_usage_series)
    for write_command in (
        add_command("store-usage", _run_store_usage),
        extract,
        series,
    ):
        write_command.add_argument("trace")
        write_command.add_argument("output")
    extract.add_argument(
        "--share", type=float, default=0.1, help="share of the jobs to keep"
    )
    series.add_argument(
        "--max-gap-slots", type=int, default=2, help="longest gap to fill"
    )

    stream = add_command("stream", _run_stream)
    stream.add_argument("name", choices=["shard_ingest", *_STREAMS])
    stream.add_argument("source")
    stream.add_argument("output")
    stream.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '1 minute'",
    )
    for job_command in (query, stream):
        job_command.add_argument(
            "--set",
            nargs="+",
            type=_parse_parameter,
            default=[],
            metavar="NAME=VALUE",
            help="job parameters",
        )
    return parser
