"""Correlation matrices and rank correlation."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    rint,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from tracewright.functions.statistics import pearson, varies
from tracewright.operators.charts import ColumnPairs, pair_points
from tracewright.operators.frames import explode_records, make_struct, union_by_name
from tracewright.operators.groups import groups_of
from tracewright.operators.ranks import average_rank, cumulative_distribution
from tracewright.sources.scratch import materialize


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return (measure_a, measure_b, n_rows, correlation) for each column pair, using rows where both are non-null.

    Values are mean-centred for numerical stability. Sums of products are aggregated per null
    pattern, and each pair then combines the patterns in which both its columns are non-null.
    This avoids exploding the input rows once per pair.
    """
    pairs = list(combinations(columns, 2))
    means = df.agg(make_struct(**{name: avg(name) for name in columns})).scalar()
    centred_df = df.select(*((col(name) - means[name]).alias(name) for name in columns))

    def sum_products(a: str, b: str) -> Column:
        return F.sum(col(a) * col(b))

    pattern_stats = centred_df.groupBy(*(col(name).isNull() for name in columns)).agg(
        count("*").alias("n"),
        *(
            make_struct(
                sum=F.sum(a), squares=sum_products(a, a), low=F.min(a), high=F.max(a)
            ).alias(a)
            for a in columns
        ),
        *(sum_products(a, b).alias(f"{a}:{b}") for a, b in pairs),
    )
    pair_structs = (
        make_struct(
            measure_a=a, measure_b=b, a=col(a), b=col(b), products=col(f"{a}:{b}")
        )
        for a, b in pairs
    )
    partial_sums = pattern_stats.select("n", explode_records(*pair_structs)).filter(
        col("products").isNotNull()
    )
    all_pairs = df.sparkSession.range(1).select(
        explode_records(*(make_struct(measure_a=a, measure_b=b) for a, b in pairs))
    )

    def compute_comoment(products_col: str, left_col: str, right_col: str) -> Column:
        return F.sum(products_col) - F.sum(f"{left_col}.sum") * F.sum(
            f"{right_col}.sum"
        ) / F.sum("n")

    denominator = sqrt(compute_comoment("a.squares", "a", "a")) * sqrt(
        compute_comoment("b.squares", "b", "b")
    )
    both_vary = (F.min("a.low") < F.max("a.high")) & (F.min("b.low") < F.max("b.high"))
    return (
        union_by_name(partial_sums, all_pairs)
        .groupBy("measure_a", "measure_b")
        .agg(
            zeroifnull(F.sum("n")).alias("n_rows"),
            when(
                both_vary,
                try_divide(compute_comoment("products", "a", "b"), denominator),
            ).alias("correlation"),
        )
    )


def pair_correlations(
    df: DataFrame, keys: Sequence[str], pairs: ColumnPairs, decimals: int = 9
) -> DataFrame:
    """Return (pair, n, pearson, spearman) for each column pair, using rows where both values are present.

    `keys` identify a row. Values are rounded to `decimals` places before ranking, so floating-point
    noise does not break ties. A coefficient is null if either column is constant at that precision.
    """
    rounded_cols = {f"{axis}_level": rint(col(axis) * 10**decimals) for axis in "xy"}
    points = materialize(
        pair_points(df, pairs, keys).dropna(subset=["x", "y"]).withColumns(rounded_cols)
    )
    pair_groups = groups_of(points, "pair")

    ranked_df = points
    for rounded_col in rounded_cols:
        ranks = cumulative_distribution(points, pair_groups, rounded_col).select(
            "pair",
            col("value").alias(rounded_col),
            average_rank().alias(f"{rounded_col}_rank"),
        )
        ranked_df = groups_of(points, "pair", rounded_col).lookup(ranked_df, ranks)

    all_pairs = df.sparkSession.range(1).select(explode(lit(list(pairs))).alias("pair"))
    return (
        union_by_name(ranked_df, all_pairs)
        .groupBy("pair")
        .agg(
            count("x").alias("n"),
            when(varies("x_level") & varies("y_level"), pearson("x", "y")).alias(
                "pearson"
            ),
            pearson("x_level_rank", "y_level_rank").alias("spearman"),
        )
    )
