"""A stream's input history, partitioned so that each micro-batch reads only the relevant partitions."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, pmod, xxhash64

from tracewright.functions.time import period_index
from tracewright.sources.tables import Table

# Number of machine buckets per time period. It may be changed between runs.
BUCKETS_SETTING = "spark.tracewright.historyBuckets"

# Size of the hash space that is split into bucket ranges. Also bounds the rows a batch collects per period.
_NUM_HASH_VALUES = 64
_MAX_WRITES_PER_PARTITION = 4


class HistoryTable:
    """A table partitioned by `cell`, a composite of record type, time period and machine hash bucket.

    A partition is compacted once more than a few batches have appended to it, so the file count scales
    with the number of partitions rather than the number of batches.
    """

    def __init__(self, spark: SparkSession, path: str, period_us: int):
        self.table = Table(spark, path, partition_by="cell")
        self.period_us = period_us

    def append(
        self, df: DataFrame, record_type: Column, timestamp: Column, tag: str
    ) -> DataFrame:
        """Append a micro-batch, unless it was committed before a restart, and return its stored rows."""
        if self.table.last_tag() != tag:
            self.table.compact(_MAX_WRITES_PER_PARTITION)
            bucket_width = -(
                -_NUM_HASH_VALUES
                // int(self.table.spark.conf.get(BUCKETS_SETTING, "1"))
            )
            bucket_start = period_index(_machine_hash(), bucket_width) * bucket_width
            partition = concat_ws(
                "_",
                record_type,
                period_index(timestamp, self.period_us),
                bucket_start,
                bucket_start + bucket_width,
            )
            self.table.append(
                df.withColumn("cell", partition).hint("rebalance", "cell"), tag
            )
        return self.table.read_last_write().drop("cell")

    def read_around(
        self, df: DataFrame, record_type: str, since: Column, until: Column
    ) -> DataFrame:
        """Read the `record_type` partitions that cover each input row's machine from `since` to `until`."""
        ranges_by_hash = defaultdict(list)
        period_bounds = df.groupBy(
            _machine_hash(), period_index(since, self.period_us)
        ).agg(F.max(period_index(until, self.period_us)))
        for machine_hash, first_period, last_period in period_bounds.collect():
            ranges_by_hash[machine_hash].append(range(first_period, last_period + 1))

        def matches_partition(partition: str) -> bool:
            partition_type, *numeric_parts = partition.split("_")
            period, bucket_start, bucket_end = map(int, numeric_parts)
            period_ranges = (
                period_range
                for hash_value in range(bucket_start, bucket_end)
                for period_range in ranges_by_hash[hash_value]
            )
            return partition_type == record_type and any(
                period in period_range for period_range in period_ranges
            )

        return self.table.read_partitions(matches_partition).drop("cell")


def _machine_hash() -> Column:
    return pmod(xxhash64("machine_id"), lit(_NUM_HASH_VALUES))
