"""Store the usage log partitioned by trace day, so analyses can read a range of days instead of individual shards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tracewright.functions.time import period_index
from tracewright.sources.tables import Table
from tracewright.trace import DAY_US, TASK_KEY_COLUMNS


def store_usage_by_day(task_usage: DataFrame, path: str) -> DataFrame:
    """Write deduplicated rows partitioned by window start day, and return summary statistics per day written.

    Only the partitions for days present in `task_usage` are overwritten. The deduplication shuffle
    hashes entire rows, so the write for a skewed day is spread across many tasks.
    """
    usage_with_day = task_usage.withColumn("day", period_index("start_us", DAY_US))
    table = Table(task_usage.sparkSession, path, partition_by="day")
    table.replace_partitions(usage_with_day.distinct())

    daily_stats = (
        table.read_last_write()
        .groupBy("day")
        .agg(
            count("*").alias("n_rows"),
            count_distinct(*TASK_KEY_COLUMNS).alias("n_tasks"),
            F.min("start_us").alias("min_start_us"),
            F.max("end_us").alias("max_end_us"),
            F.sum("mean_cpu").alias("sum_mean_cpu"),
        )
    )
    n_dropped = (col("count") - col("n_rows")).alias("n_dropped")
    return daily_stats.join(usage_with_day.groupBy("day").count(), "day").select(
        "day",
        "n_rows",
        n_dropped,
        "n_tasks",
        "min_start_us",
        "max_end_us",
        "sum_mean_cpu",
    )


def read_usage_days(
    spark: SparkSession, path: str, first_day: int, last_day: int
) -> DataFrame:
    """Read the usage rows from `first_day` to `last_day` inclusive, pruning all other partitions."""
    return (
        Table(spark, path)
        .read_partitions(lambda day: first_day <= int(day) <= last_day)
        .drop("day")
    )
