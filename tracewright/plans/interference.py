"""Task slowdown from colocation and machine effects, measured in cycles per instruction (CPI)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, lit, ln, when

from tracewright.functions.time import period_index
from tracewright.operators.effects import two_way_effects
from tracewright.operators.groups import groups_of
from tracewright.operators.ordered import group_sum, with_window_columns
from tracewright.trace import SLOT_US, TASK_KEY_COLUMNS


def cpi_by_colocation(task_usage: DataFrame) -> DataFrame:
    """Aggregate CPI by the number of tasks colocated on a machine in a five-minute slot.

    CPI varies widely between programs, so `slowdown` is the geometric mean of each row's CPI
    normalized by its job's geometric mean.
    """
    valid_cpi = when(col("cpi") > 0, col("cpi")).alias("cpi")
    usage = task_usage.select(
        "machine_id",
        period_index("start_us", SLOT_US).alias("slot"),
        *TASK_KEY_COLUMNS,
        valid_cpi
    )
    machine_slot_groups = groups_of(usage, "machine_id", "slot")
    per_task = (
        machine_slot_groups.gather(usage)
        .groupBy(*machine_slot_groups.keys, *TASK_KEY_COLUMNS)
        .agg(
            count("cpi").alias("n_rows"),
            F.sum("cpi").alias("cpi"),
            F.sum(ln("cpi")).alias("log_cpi"),
        )
    )
    per_job = (
        with_window_columns(
            per_task, machine_slot_groups, TASK_KEY_COLUMNS, n_tasks=group_sum(lit(1))
        )
        .filter(col("n_rows") > 0)
        .groupBy("job_id", "n_tasks")
        .agg(*(F.sum(name).alias(name) for name in ("n_rows", "cpi", "log_cpi")))
    )
    # Window partitions stay small: each job has one row per colocation count, regardless of its usage row count.
    job_window = Window.partitionBy("job_id")
    job_mean_log_cpi = F.sum("log_cpi").over(job_window) / F.sum("n_rows").over(
        job_window
    )
    return (
        per_job.withColumn(
            "log_excess", col("log_cpi") - col("n_rows") * job_mean_log_cpi
        )
        .groupBy("n_tasks")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            (F.sum("cpi") / F.sum("n_rows")).alias("avg_cpi"),
            exp(F.sum("log_excess") / F.sum("n_rows")).alias("slowdown"),
        )
    )


def machine_slowdown_factors(
    task_usage: DataFrame, tolerance: float = 1e-8
) -> DataFrame:
    """Estimate each machine's slowdown factor, controlling for its job mix.

    Ridge regression decomposes log CPI into a job effect and a machine effect, using one
    observation per job and machine. A slowdown above 1 indicates a slow machine.
    """
    observations = (
        task_usage.filter(col("cpi") > 0)
        .groupBy("job_id", "machine_id")
        .agg(avg(ln("cpi")).alias("y"))
    )
    effects = two_way_effects(
        observations, "machine_id", "job_id", "y", tolerance=tolerance
    )
    return effects.select(
        "machine_id", col("n").alias("n_jobs"), exp("effect").alias("slowdown")
    )
