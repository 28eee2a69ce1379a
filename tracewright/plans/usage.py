"""Task resource usage profiles and correlations between CPU, memory and other measures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, zeroifnull

from tracewright.functions.statistics import pearson
from tracewright.operators.charts import heatmap, scatter_points
from tracewright.operators.correlation import correlation_matrix
from tracewright.trace import SECOND_US, TASK_KEY_COLUMNS

PROFILE_MEASURES = ("mean_cpu", "assigned_mem", "max_cpu", "max_mem")
MATRIX_MEASURES = (
    "assigned_mem",
    "cpi",
    "mai",
    "max_cpu",
    "max_mem",
    "mean_cpu",
    "mean_disk_time",
    "total_cache",
)


def profile_pairs(*pairs: tuple[str, str]) -> dict[str, tuple[str, str]]:
    """Map an 'x:y' chart name to the per-task mean columns for each pair of source columns."""
    return {f"{x}:{y}": (f"avg_{x}", f"avg_{y}") for x, y in pairs}


CPU_MEMORY_PAIRS = profile_pairs(("mean_cpu", "assigned_mem"), ("max_cpu", "max_mem"))


def deduplicate_usage_windows(task_usage: DataFrame, *measures: str) -> DataFrame:
    """Deduplicate usage windows to avoid double counting, keeping only those with a positive duration.

    Each measure takes its maximum across duplicates, or 0 if all of its values are null.
    """
    return (
        task_usage.filter(col("end_us") > col("start_us"))
        .groupBy(*TASK_KEY_COLUMNS, "machine_id", "start_us", "end_us")
        .agg(*(zeroifnull(F.max(name)).alias(name) for name in measures))
    )


def resource_seconds(measure: str) -> Column:
    """Return an aggregate expression that sums `measure` times the usage window duration in seconds."""
    return F.sum(col(measure) * ((col("end_us") - col("start_us")) / SECOND_US))


def task_usage_profile(task_usage: DataFrame) -> DataFrame:
    """Average the mean and peak CPU and memory usage per task. Rows are not weighted by window duration."""
    return task_usage.groupBy(*TASK_KEY_COLUMNS).agg(
        *(avg(name).alias(f"avg_{name}") for name in PROFILE_MEASURES)
    )


def cpu_memory_correlation(task_usage: DataFrame) -> DataFrame:
    """Return one row of Pearson correlations between CPU and memory over all usage rows, for means and peaks.

    The first two coefficients treat nulls as 0; the pairwise ones skip rows where either value is null.
    """
    pairs = {
        "corr_mean": ("mean_cpu", "assigned_mem"),
        "corr_max": ("max_cpu", "max_mem"),
    }
    return task_usage.agg(
        *(
            pearson(zeroifnull(x), zeroifnull(y)).alias(name)
            for name, (x, y) in pairs.items()
        ),
        *(pearson(x, y).alias(f"{name}_pairwise") for name, (x, y) in pairs.items()),
    )


def cpu_memory_scatter(task_usage: DataFrame, max_tasks: int = 1000) -> DataFrame:
    """Return a deterministic sample of tasks for the two CPU vs. memory scatter plots."""
    return scatter_points(
        task_usage_profile(task_usage), TASK_KEY_COLUMNS, CPU_MEMORY_PAIRS, max_tasks
    )


def cpu_memory_heatmap(task_usage: DataFrame, bins_per_unit: int = 100) -> DataFrame:
    """Count all tasks in 2D bins for the two CPU vs. memory heatmaps."""
    return heatmap(
        task_usage_profile(task_usage), CPU_MEMORY_PAIRS, bins_per_unit
    ).withColumnRenamed("n", "n_tasks")


def usage_correlation_matrix(
    task_usage: DataFrame, measures: Sequence[str] = MATRIX_MEASURES
) -> DataFrame:
    """Compute the correlation of each pair of measures over the usage rows where both are non-null."""
    return correlation_matrix(task_usage, measures)
