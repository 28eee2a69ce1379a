"""Ridge regression on two crossed factors with any number of levels.

Spark ML holds a model's coefficients in a single process, which does not scale to one coefficient per
job. Here the coefficients are stored as DataFrame rows, and each solver iteration performs two joins.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, zeroifnull

from tracewright.functions.aggregates import sum_if
from tracewright.operators.frames import union_by_name
from tracewright.operators.groups import groups_of
from tracewright.operators.ordered import group_sum, with_window_columns
from tracewright.sources.scratch import materialize, materialize_with_metrics

_MAX_STEPS = 1000


def two_way_effects(
    df: DataFrame,
    factor: str,
    other_factor: str,
    value_col: str,
    penalty: float = 1.0,
    tolerance: float = 1e-8,
) -> DataFrame:
    """Fit value = mean + `factor` effect + `other_factor` effect, and return (factor, n, effect).

    The ridge penalty applies to both factors. The `other_factor` effects have a closed form given the
    `factor` effects, and eliminating them leaves a positive definite system with one unknown per level.
    The system is diagonally dominant by a margin of at least `penalty`, so a small residual guarantees
    that every effect is accurate to within `tolerance`.
    """
    observations, metrics = materialize_with_metrics(
        df.select(factor, other_factor, value_col), mean=zeroifnull(avg(value_col))
    )
    factor_groups = groups_of(observations, factor)
    other_groups = groups_of(observations, other_factor)
    counted_df = with_window_columns(
        observations, other_groups, [factor], n_alike=group_sum(lit(1))
    )
    # Caching preserves the partitioning, which avoids reshuffling as long as the effects are small enough to broadcast.
    cached_df = counted_df.persist()
    # A singleton level of `other_factor` couples no levels of `factor`, so it is absorbed into the diagonal once.
    is_singleton = col("n_alike") == 1
    singleton_leverage = 1 / (1 + penalty)
    level_pairs = cached_df.filter(~is_singleton).select(factor, other_factor)

    def fit_other_factor(amounts: DataFrame) -> DataFrame:
        """Fit `other_factor` to the `amount` column and return (factor, fitted, leverage) per observation."""
        leverage = 1 / (count("*") + penalty)
        fitted_df = amounts.groupBy(other_factor).agg(
            (F.sum("amount") * leverage).alias("fitted"), leverage.alias("leverage")
        )
        return other_groups.lookup(level_pairs, fitted_df.hint("merge")).drop(
            other_factor
        )

    def apply_matrix(state: DataFrame) -> DataFrame:
        amounts = factor_groups.lookup(
            level_pairs, state.select(factor, col("guess").alias("amount"))
        )
        product = F.sum("own_weight") * F.sum("guess") - zeroifnull(F.sum("fitted"))
        passthrough_cols = (
            F.sum(name).alias(name) for name in state.columns if name != factor
        )
        return (
            union_by_name(state, fit_other_factor(amounts))
            .groupBy(factor)
            .agg(*passthrough_cols, product.alias("image"))
        )

    centred_df = cached_df.withColumn("amount", col(value_col) - metrics["mean"])
    self_weight = (
        count("amount") + penalty - singleton_leverage * count_if(is_singleton)
    )
    fitted = zeroifnull(F.sum("fitted")) + singleton_leverage * sum_if(
        "amount", is_singleton
    )
    equations = (
        union_by_name(centred_df, fit_other_factor(centred_df.filter(~is_singleton)))
        .groupBy(factor)
        .agg(
            count("amount").alias("n"),
            self_weight.alias("own_weight"),
            (self_weight - zeroifnull(F.sum("leverage"))).alias("diagonal"),
            (F.sum("amount") - fitted).alias("residual"),
        )
    )
    try:
        solution_df = _solve_conjugate_gradient(
            materialize(equations), apply_matrix, tolerance * penalty
        )
    finally:
        cached_df.unpersist()
    return solution_df.select(factor, "n", col("solution").alias("effect"))


def _solve_conjugate_gradient(
    equations: DataFrame,
    apply_matrix: Callable[[DataFrame], DataFrame],
    max_residual: float,
) -> DataFrame:
    """Solve a linear system by Jacobi-preconditioned conjugate gradient, adding a `solution` column.

    `equations` holds the matrix diagonal in `diagonal` and the right-hand side in `residual`.
    `apply_matrix` multiplies the `guess` column by the matrix and returns the product as `image`.
    Uses the Chronopoulos and Gear (1989) recurrence, which computes all of an iteration's inner
    products in the same pass as the matrix-vector product.
    """
    residual = col("residual")
    preconditioned = col("guess")
    matvec = col("image")
    aggs = {
        "energy": F.sum(preconditioned * residual),
        "curvature": F.sum(preconditioned * matvec),
        "worst": F.max(F.abs(residual)),
    }
    state = equations.withColumns(
        dict.fromkeys(("solution", "direction", "direction_image"), lit(0.0))
    )
    rho = alpha = float("inf")
    for _ in range(_MAX_STEPS):
        state, metrics = materialize_with_metrics(
            apply_matrix(state.withColumn("guess", residual / col("diagonal"))), **aggs
        )
        if (metrics["worst"] or 0.0) <= max_residual:
            return state
        beta = metrics["energy"] / rho
        rho = metrics["energy"]
        alpha = rho / (metrics["curvature"] - beta * rho / alpha)
        direction = preconditioned + beta * col("direction")
        direction_matvec = matvec + beta * col("direction_image")
        state = state.withColumns(
            {
                "solution": col("solution") + alpha * direction,
                "residual": residual - alpha * direction_matvec,
                "direction": direction,
                "direction_image": direction_matvec,
            }
        ).drop("image")
    raise RuntimeError(f"no convergence in {_MAX_STEPS} steps")
