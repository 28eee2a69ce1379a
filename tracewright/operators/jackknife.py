"""Jackknife (leave-one-out) error estimates for statistics derived from sums, in one pass instead of one per unit."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt, var_pop, when

from tracewright.functions.aggregates import min_if
from tracewright.functions.statistics import TOLERANCE
from tracewright.operators.frames import make_struct
from tracewright.operators.groups import groups_of
from tracewright.sources.scratch import materialize


def with_overall_aggregates(rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Add an `overall` struct column of aggregates over all rows with the same `figure`."""
    materialized = materialize(rows)
    overall = materialized.groupBy("figure").agg(
        make_struct(**aggregates).alias("overall")
    )
    return groups_of(materialized, "figure").lookup(materialized, overall)


def leave_one_out(
    unit_sums: DataFrame, statistic: Callable[[Mapping[str, Column]], Column]
) -> DataFrame:
    """Compute the full-sample `estimate` and leave-one-out `replicate` from one (figure, unit, sums...) row per unit."""
    sum_cols = unit_sums.drop("figure", "unit").columns
    totals = {name: col("overall")[name] for name in sum_cols}
    replicate_totals = {name: total - col(name) for name, total in totals.items()}
    with_totals = with_overall_aggregates(
        unit_sums, **{name: F.sum(name) for name in sum_cols}
    )
    return with_totals.select(
        "figure",
        "unit",
        statistic(totals).alias("estimate"),
        statistic(replicate_totals).alias("replicate"),
    )


def summarize_replicates(replicates: DataFrame) -> DataFrame:
    """Return each figure's estimate, n_units, jackknife std_error, min and max replicates and most influential unit.

    The last four are null unless there are at least two units and all their replicates are non-null.
    """
    deviation = F.abs(col("replicate") - col("estimate"))
    n_units = count("*")
    replicate_stats = {
        "std_error": sqrt((n_units - 1) * var_pop("replicate")),
        "lowest": F.min("replicate"),
        "highest": F.max("replicate"),
        "top_unit": min_if("unit", col("overall.shift") - deviation <= TOLERANCE),
    }
    is_defined = (n_units > 1) & (count("replicate") == n_units)
    return (
        with_overall_aggregates(replicates, shift=F.max(deviation))
        .groupBy("figure")
        .agg(
            F.max("estimate").alias("estimate"),
            n_units.alias("n_units"),
            *(
                when(is_defined, value).alias(name)
                for name, value in replicate_stats.items()
            ),
        )
    )
