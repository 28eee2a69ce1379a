"""Preview how a delivery would change the standard report's results before merging it."""

from collections import defaultdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tracewright.functions.aggregates import max_if
from tracewright.jobs.deliveries import find_new_rows
from tracewright.jobs.ingest import handle_missing_and_unknown_logs, find_bad_lines
from tracewright.jobs.report import ANALYSES, summarise_analysis
from tracewright.operators.frames import union_by_name
from tracewright.plans.load import measure_machine_groups
from tracewright.plans.scheduling import class_counts
from tracewright.session import run_concurrently
from tracewright.sources.logs import JOB_EVENTS, LOGS, TASK_EVENTS, TASK_USAGE, LogSpec
from tracewright.sources.readers import read_log
from tracewright.sources.scratch import checkpoint, materialize, scratch_scope
from tracewright.sources.shards import DeliverySource, open_delivery
from tracewright.sources.tables import Table
from tracewright.sources.validation import parse_valid_rows

_PHASES = ("before", "after")
_PER_CLASS_ANALYSES = ("scheduling_class_distribution", "eviction_rate_by_class")


def delivery_impact_report(
    spark: SparkSession, trace_dir: str, source: DeliverySource, output_dir: str
) -> DataFrame:
    """Return each analysis's new input row count, and its row count and headline metric before and after a delivery.

    The trace is not modified. Each log's distinct new rows are written to `output_dir/added`, invalid lines and
    lines from unknown logs to `output_dir/quarantine`, and results to `output_dir/before` and `output_dir/after`.
    A log with no shards triggers a warning. A rerun overwrites all outputs.
    """
    delivery = open_delivery(spark, source)
    existing = {log: read_log(spark, trace_dir, log) for log in LOGS.values()}
    handle_missing_and_unknown_logs(delivery, existing, f"{output_dir}/quarantine")
    new_row_counts = {}
    shared_kwargs = defaultdict(dict)

    def get_table(subdir: str, name: str) -> Table:
        return Table(spark, f"{output_dir}/{subdir}/{name}")

    def stage_log(log: LogSpec) -> None:
        get_table("quarantine", log.name).replace(find_bad_lines(delivery.lines, log))
        with scratch_scope():
            get_table("added", log.name).replace(
                find_new_rows(
                    existing[log], materialize(parse_valid_rows(delivery.lines, log))
                )
            )
        new_row_counts[log] = get_table("added", log.name).read().count()

    def count_added_rows(name: str) -> int:
        return sum(new_row_counts[log] for log in ANALYSES[name].logs)

    def read_input(log: LogSpec, phase: str) -> DataFrame:
        return (
            existing[log]
            if phase == "before"
            else existing[log].unionByName(get_table("added", log.name).read())
        )

    def precompute_class_counts() -> None:
        for phase in (
            _PHASES if any(map(count_added_rows, _PER_CLASS_ANALYSES)) else ["before"]
        ):
            counts = checkpoint(
                class_counts(
                    read_input(JOB_EVENTS, phase), read_input(TASK_EVENTS, phase)
                )
            )
            for name in _PER_CLASS_ANALYSES:
                # There is only one row per level and class, so use a single partition to sort without a shuffle.
                shared_kwargs[name, phase]["counts"] = counts.coalesce(1)

    def precompute_machine_groups() -> None:
        # The "after" logs are a superset of the "before" logs, so one estimate bounds task sizes in both phases.
        machine_groups = measure_machine_groups(
            read_input(TASK_USAGE, "after"), read_input(TASK_EVENTS, "after")
        )
        for phase in _PHASES:
            shared_kwargs["usage_by_event_count", phase]["machines"] = machine_groups

    def compute_result(name: str, phase: str) -> DataFrame:
        return ANALYSES[name].compute(
            *(read_input(log, phase) for log in ANALYSES[name].logs),
            **shared_kwargs[name, phase],
        )

    def run_analysis(name: str) -> None:
        before_table = get_table("before", name)
        before_table.replace(compute_result(name, "before"))
        get_table("after", name).replace(
            compute_result(name, "after")
            if count_added_rows(name)
            else before_table.read()
        )

    def summarise_phase(name: str, phase: str) -> DataFrame:
        labels = {
            "phase": lit(phase),
            "n_added": lit(count_added_rows(name)).cast("long"),
        }
        return summarise_analysis(name, get_table(phase, name).read()).withColumns(
            labels
        )

    run_concurrently(spark, [partial(stage_log, log) for log in existing])
    run_concurrently(spark, [precompute_class_counts, precompute_machine_groups])
    run_concurrently(spark, [partial(run_analysis, name) for name in ANALYSES])
    pivoted_metrics = (
        max_if(metric, col("phase") == phase).alias(f"{metric}_{phase}")
        for metric in ("n_rows", "headline")
        for phase in _PHASES
    )
    summaries = union_by_name(
        *(summarise_phase(name, phase) for name in ANALYSES for phase in _PHASES)
    )
    return summaries.groupBy("analysis", "n_added").agg(*pivoted_metrics)
