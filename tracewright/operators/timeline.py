"""Fixed-interval time series of totals across many entities."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, greatest, lag, lit, sequence

from tracewright.functions.time import period_index
from tracewright.operators.frames import union_by_name

_TICKS_PER_BLOCK = 1024


def totals_over_time(
    states: DataFrame,
    keys: Sequence[str],
    step_us: int,
    until_us: int | None,
    **measures: Column
) -> DataFrame:
    """Return one row per at_us = 0, step_us, ... up to until_us, with each measure summed over all entities.

    `states` has one row per entity and `tick` at which a new state takes effect, so no entity has
    more rows than there are ticks. Only deltas are summed, avoiding a cross join of entities and
    ticks. Earlier deltas are carried over to the start of each block of ticks, so blocks compute their
    running totals independently. Measures should be integers or decimals so that deltas cancel exactly.
    """
    n_ticks = 0 if until_us is None else until_us // step_us + 1
    entity_window = Window.partitionBy(*keys).orderBy("tick")
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    deltas = (
        states.select(
            *keys, "tick", *(value.alias(name) for name, value in measures.items())
        )
        .filter(col("tick") < n_ticks)
        .withColumns(
            {
                name: col(name) - lag(name, default=0).over(entity_window)
                for name in measures
            }
        )
        .groupBy("tick")
        .agg(*sum_exprs)
    )

    block = period_index("tick", _TICKS_PER_BLOCK)
    block_deltas = deltas.withColumn(
        "block", explode(sequence(block, lit((n_ticks - 1) // _TICKS_PER_BLOCK)))
    )
    block_deltas = block_deltas.withColumn(
        "tick", greatest("tick", col("block") * _TICKS_PER_BLOCK)
    )
    time_spine = (
        states.sparkSession.range(n_ticks).toDF("tick").withColumn("block", block)
    )
    cumulative_window = Window.partitionBy("block").orderBy("tick")
    return (
        union_by_name(block_deltas, time_spine)
        .repartition("block")
        .groupBy("block", "tick")
        .agg(*sum_exprs)
        .select(
            (col("tick") * step_us).alias("at_us"),
            *(
                coalesce(F.sum(name).over(cumulative_window), lit(0)).alias(name)
                for name in measures
            ),
        )
    )
