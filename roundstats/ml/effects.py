"""Additive effects of nickname, club and position on points, fitted by ridge regression on one-hot features.

There is one coefficient per category, too many to hold on a single node as MLlib's solvers do. The
normal equations (X'X + penalty) b = X'y are therefore solved by conjugate gradient on DataFrames.
X'X is a table of category co-occurrence counts, and the solver's vectors are columns of a table
with one row per category, so each iteration is one join and one aggregation.

The solver is the Chronopoulos-Gear variant of conjugate gradient, which needs a single global
reduction per iteration, with a Jacobi (diagonal) preconditioner.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roundstats.ml.encoding import CATEGORICAL_FEATURES, LABEL, category_as_string
from roundstats.operators.joins import Lookup, repeated_join
from roundstats.workspace import materialize_with

RIDGE_PENALTY = 15.0
TOLERANCE = 0.005

_MAX_ITERATIONS = 500
# Solver state columns. `image` is the product of the matrix and `direction`.
_SOLVER_VECTORS = ("effect", "residual", "direction", "image")


def fit_additive_effects(
    df: DataFrame, penalty: float = RIDGE_PENALTY, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return one row per category with `n_rows` and `adjusted_points` (the global mean plus its effect).

    Rows with a null label or category are ignored. The penalty acts like that many extra
    appearances at the mean. Every effect is within `tolerance` of the exact solution.
    """
    if penalty <= 0:
        raise ValueError("The effects are unique only with a positive penalty")
    pairs_df, stats = materialize_with(
        _aggregate_cooccurrences(df),
        mean=F.try_divide(F.sum("points"), F.sum("n_rows")),
    )
    mean = stats["mean"] or 0.0
    is_diagonal = F.col("term") == F.col("other")
    matrix_df = pairs_df.select(
        "term",
        "other",
        (F.col("n_rows") + is_diagonal.cast("int") * penalty).alias("entry"),
    )
    initial_residual = (F.col("points") - mean * F.col("n_rows")).alias("residual")
    rhs_df = pairs_df.filter(is_diagonal).select("term", "n_rows", initial_residual)
    term_parts = F.split("term", ":", 2)
    return _solve_conjugate_gradient(matrix_df, rhs_df, penalty, tolerance).select(
        term_parts[0].alias("column_name"),
        term_parts[1].alias("category"),
        "n_rows",
        (F.col("effect") + mean).alias("adjusted_points"),
    )


def _aggregate_cooccurrences(df: DataFrame) -> DataFrame:
    """Sum `n_rows` and `points` per co-occurring (`term`, `other`) pair, where a term is '<column>:<category>'."""
    complete_df = df.dropna(subset=[LABEL, *CATEGORICAL_FEATURES])
    totals_df = complete_df.groupBy(*CATEGORICAL_FEATURES).agg(
        F.count("*").alias("n_rows"), F.sum(LABEL).alias("points")
    )
    terms = [
        F.concat(F.lit(f"{name}:"), category_as_string(name))
        for name in CATEGORICAL_FEATURES
    ]
    pairs = F.array(
        *(
            F.struct(a.alias("term"), b.alias("other"))
            for a, b in itertools.product(terms, repeat=2)
        )
    )
    exploded_df = totals_df.select(F.inline(pairs), "n_rows", "points")
    return exploded_df.groupBy("term", "other").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("points").alias("points")
    )


def _solve_conjugate_gradient(
    matrix_df: DataFrame, rhs_df: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Solve for each term's `effect`.

    Every eigenvalue of the matrix is at least the penalty, so the residual norm divided by the
    penalty bounds the error.
    """
    residual = F.col("residual")
    preconditioned = residual / (F.col("n_rows") + penalty)
    global_aggs = {
        "norm": F.sum(residual * preconditioned),
        "curvature": F.sum(F.col("product") * preconditioned),
        "error": F.coalesce(F.sqrt(F.sum(residual * residual)) / penalty, F.lit(0.0)),
    }
    # Carry each term's state through the aggregation on its diagonal entry to avoid a second join.
    is_diagonal = F.col("term") == F.col("other")
    term_aggs = [
        F.max(F.when(is_diagonal, F.col(name))).alias(name)
        for name in ("n_rows", *_SOLVER_VECTORS)
    ]
    term_aggs.append(F.sum(F.col("entry") * preconditioned).alias("product"))
    initial_state = Lookup.of(
        rhs_df.withColumns(
            {name: F.lit(0.0) for name in _SOLVER_VECTORS if name != "residual"}
        )
    )
    state_df = initial_state.rows
    norm = None
    alpha = None
    # Iterations change the state's values but not its size.
    with repeated_join(matrix_df, initial_state, ["other"]) as join_matrix:
        for _ in range(_MAX_ITERATIONS):
            product_df = (
                join_matrix(state_df.withColumnRenamed("term", "other"))
                .groupBy("term")
                .agg(*term_aggs)
            )
            state_df, metrics = materialize_with(product_df, **global_aggs)
            if metrics["error"] <= tolerance:
                return state_df
            beta = metrics["norm"] / norm if norm else 0.0
            norm = metrics["norm"]
            alpha = norm / (
                metrics["curvature"] - (beta * norm / alpha if alpha else 0.0)
            )
            state_df = _conjugate_gradient_step(state_df, preconditioned, beta, alpha)
    raise RuntimeError(f"The effects did not converge in {_MAX_ITERATIONS} steps")


def _conjugate_gradient_step(
    state_df: DataFrame, preconditioned: Column, beta: float, alpha: float
) -> DataFrame:
    """Take a step of size `alpha` along a new search direction, which weights the previous one by `beta`."""
    direction = preconditioned + beta * F.col("direction")
    image = F.col("product") + beta * F.col("image")
    updates = {
        "effect": F.col("effect") + alpha * direction,
        "residual": F.col("residual") - alpha * image,
    }
    return state_df.withColumns(
        {**updates, "direction": direction, "image": image}
    ).drop("product")
