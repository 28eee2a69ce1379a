"""The standard report: run ten analyses on raw CSV shards and save the results as tables."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tracewright.jobs.ingest import handle_missing_and_unknown_logs, ingest_lines
from tracewright.operators.frames import union_by_name
from tracewright.plans.capacity import cpu_capacity_histogram
from tracewright.plans.downtime import capacity_loss
from tracewright.plans.evictions import eviction_rate_by_class
from tracewright.plans.inventory import machine_size_density
from tracewright.plans.lifecycle import task_interruption_rate
from tracewright.plans.load import usage_by_event_count
from tracewright.plans.placement import job_locality
from tracewright.plans.requests import requested_vs_used
from tracewright.plans.scheduling import scheduling_class_distribution
from tracewright.plans.usage import cpu_memory_correlation
from tracewright.session import run_concurrently
from tracewright.sources.logs import (
    JOB_EVENTS,
    LOGS,
    MACHINE_EVENTS,
    MACHINE_META,
    TASK_EVENTS,
    TASK_USAGE,
    LogSpec,
)
from tracewright.sources.readers import read_log
from tracewright.sources.shards import DeliverySource, open_delivery
from tracewright.sources.tables import Table

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Analysis:
    """A report analysis: its compute function, its input logs and the column summed for its headline metric."""

    compute: Callable[..., DataFrame]
    logs: tuple[LogSpec, ...]
    headline: str


ANALYSES = {
    "cpu_capacity_histogram": Analysis(
        cpu_capacity_histogram, (MACHINE_EVENTS,), "n_machines"
    ),
    "capacity_loss": Analysis(capacity_loss, (MACHINE_EVENTS,), "pct_lost"),
    "scheduling_class_distribution": Analysis(
        scheduling_class_distribution, (JOB_EVENTS, TASK_EVENTS), "n_entities"
    ),
    "eviction_rate_by_class": Analysis(
        eviction_rate_by_class, (JOB_EVENTS, TASK_EVENTS), "probability"
    ),
    "job_locality": Analysis(job_locality, (TASK_EVENTS,), "pct_of_jobs"),
    "requested_vs_used": Analysis(
        requested_vs_used, (TASK_EVENTS, TASK_USAGE), "avg_mean_cpu"
    ),
    "usage_by_event_count": Analysis(
        usage_by_event_count, (TASK_USAGE, TASK_EVENTS), "avg_max_cpu"
    ),
    "cpu_memory_correlation": Analysis(
        cpu_memory_correlation, (TASK_USAGE,), "corr_mean"
    ),
    "task_interruption_rate": Analysis(
        task_interruption_rate, (TASK_EVENTS,), "pct_interrupted"
    ),
    "machine_size_density": Analysis(machine_size_density, (MACHINE_META,), "n"),
}


def run_report(
    spark: SparkSession,
    source: DeliverySource,
    output_dir: str,
    analyses: Sequence[str] = (),
) -> DataFrame:
    """Run the given analyses (default: all) on a delivery folder or per-log paths; return (analysis, n_rows, headline).

    Logs are parsed once into `output_dir/logs`, with invalid lines and lines from unknown logs under
    `quarantine`. A required log with no shards triggers a warning and is treated as empty. Each result is
    written to `output_dir/results/NAME`. Outputs are tagged with the fingerprints of their input shards,
    so a rerun recomputes only those that are incomplete or stale.
    """
    names = list(dict.fromkeys(analyses or ANALYSES))
    unknown = [name for name in names if name not in ANALYSES]
    if unknown:
        raise ValueError(
            f"unknown analyses: {', '.join(unknown)}; choose from {', '.join(ANALYSES)}"
        )

    delivery = open_delivery(spark, source)
    logs_dir = f"{output_dir}/logs"
    handle_missing_and_unknown_logs(
        delivery,
        (log for name in names for log in ANALYSES[name].logs),
        f"{logs_dir}/quarantine",
    )
    fingerprints = {name: delivery.fingerprints.get(name, "none") for name in LOGS}
    result_tables = {
        name: Table(spark, f"{output_dir}/results/{name}") for name in names
    }
    tags = {
        name: "+".join(fingerprints[log.name] for log in ANALYSES[name].logs)
        for name in names
    }
    pending = [name for name in names if result_tables[name].last_tag() != tags[name]]
    _log.info("%d of %d analyses are left to do", len(pending), len(names))

    def run_analysis(name: str) -> None:
        logs = (read_log(spark, logs_dir, log) for log in ANALYSES[name].logs)
        result_tables[name].replace(ANALYSES[name].compute(*logs), tags[name])

    required_logs = {log for name in pending for log in ANALYSES[name].logs}
    run_concurrently(
        spark,
        [
            partial(
                ingest_lines, delivery.lines, log, logs_dir, tag=fingerprints[log.name]
            )
            for log in required_logs
        ],
    )
    run_concurrently(spark, [partial(run_analysis, name) for name in pending])
    return union_by_name(
        *(
            summarise_analysis(name, table.read())
            for name, table in result_tables.items()
        )
    )


def summarise_analysis(name: str, result: DataFrame) -> DataFrame:
    """Summarise an analysis result as a single (analysis, n_rows, headline) row."""
    return result.agg(
        lit(name).alias("analysis"),
        count("*").alias("n_rows"),
        F.sum(ANALYSES[name].headline).cast("double").alias("headline"),
    )
