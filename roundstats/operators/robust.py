"""Huber regression: linear fits that are robust to outliers in scores and price changes.

The loss is quadratic for residuals within a threshold and linear beyond it. Newton's method
converges in a few iterations, because it is exact once the outliers are known. A step that does not
lower the loss is retried with more damping, which adds curvature for the outliers, up to that of
iteratively reweighted least squares (IRLS), which always descends.

All regressions are solved together: each iteration is one aggregation over the cached points that
returns one row per regression.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from roundstats.functions import moments
from roundstats.functions.literals import typed_literal, create_literal_df
from roundstats.operators.regression import (
    RegressionSpec,
    fit_points,
    explode_regression_points,
    with_spec_columns,
)

# The threshold, in residual standard deviations, that gives 95% efficiency on normally distributed data.
HUBER_TUNING = 1.345

_MIN_THRESHOLD = 1e-9
_TOLERANCE = 1e-8
_ROUNDING_EPSILON = 1e-12
_MIN_DAMPING = 1e-3
_MAX_ITERATIONS = 200


@dataclass
class _SolverState:
    """Solver state for one regression. `position` holds the fitted value at the mean x, and the slope."""

    mean_x: float
    threshold: float
    position: np.ndarray
    trial: np.ndarray
    accepted: Row | None = None
    damping: float = _MIN_DAMPING

    def advance(self, terms: Row) -> bool:
        """Accept or reject the trial parameters by their loss and compute the next trial. Return True on convergence."""
        if (
            self.accepted is None
            or self.damping >= 1
            or terms.loss <= self.accepted.loss * (1 + _ROUNDING_EPSILON)
        ):
            self.position, self.accepted = self.trial, terms
            self.damping = max(self.damping / 10, _MIN_DAMPING)
        else:
            self.damping = min(self.damping * 10, 1.0)
        w, wx, wxx = np.array(self.accepted.inliers) + self.damping * np.array(
            self.accepted.outliers
        )
        step = np.linalg.solve([[w, wx], [wx, wxx]], self.accepted.pull)
        self.trial = self.position + step
        return bool(
            np.abs(step).max()
            <= _TOLERANCE + _ROUNDING_EPSILON * np.abs(self.position).max()
        )


def fit_huber_lines(
    df: DataFrame, specs: Sequence[RegressionSpec], tuning: float = HUBER_TUNING
) -> DataFrame:
    """Fit Huber regressions and return one row per spec with `n`, `threshold`, `slope` and `intercept`.

    The threshold is fixed at `tuning` times the RMSE of the least-squares fit. The threshold and
    coefficients are null for a spec with fewer than two distinct x values.
    """
    points_df = explode_regression_points(df, specs).persist()
    try:
        ols_fits = (
            fit_points(points_df, specs)
            .withColumn("sse", moments.residual_sum_of_squares())
            .collect()
        )
        states = {
            fit.line: _start(fit, tuning) for fit in ols_fits if fit.slope is not None
        }
        _minimise_huber_loss(
            points_df,
            {
                index: state
                for index, state in states.items()
                if state.threshold >= _MIN_THRESHOLD
            },
        )
    finally:
        points_df.unpersist()
    results = [
        {"line": fit.line, "n": fit.n, **_get_fit_parameters(states.get(fit.line))}
        for fit in ols_fits
    ]
    schema = "line int, n bigint, threshold double, slope double, intercept double"
    results_df = create_literal_df(df.sparkSession, results, schema)
    return with_spec_columns(results_df, specs).select(
        *RegressionSpec._fields, "n", "threshold", "slope", "intercept"
    )


def _start(ols_fit: Row, tuning: float) -> _SolverState:
    initial_params = np.array([ols_fit.mean_y, ols_fit.slope])
    return _SolverState(
        ols_fit.mean_x,
        tuning * math.sqrt(ols_fit.sse / ols_fit.n),
        initial_params,
        initial_params,
    )


def _get_fit_parameters(state: _SolverState | None) -> dict[str, float]:
    if state is None:
        return {}
    centred_intercept, slope = state.trial
    return {
        "threshold": state.threshold,
        "slope": slope,
        "intercept": centred_intercept - slope * state.mean_x,
    }


def _minimise_huber_loss(points_df: DataFrame, states: dict[int, _SolverState]) -> None:
    for _ in range(_MAX_ITERATIONS):
        if not states:
            return
        converged = {
            terms.line
            for terms in _aggregate_huber_terms(points_df, states)
            if states[terms.line].advance(terms)
        }
        states = {
            index: state for index, state in states.items() if index not in converged
        }
    if states:
        raise RuntimeError(
            f"Huber regression did not converge in {_MAX_ITERATIONS} steps"
        )


def _aggregate_huber_terms(
    points_df: DataFrame, states: dict[int, _SolverState]
) -> list[Row]:
    """Compute the loss, negative gradient and Hessian terms of each regression in `states` at its trial parameters."""
    params_by_spec = [
        (
            [state.mean_x, state.threshold, *state.trial]
            if (state := states.get(index))
            else None
        )
        for index in range(max(states) + 1)
    ]
    params = F.get(typed_literal(params_by_spec, "array<array<double>>"), "line")
    mean_x, threshold, centred_intercept, slope = (params[i] for i in range(4))
    centred_x = F.col("x") - mean_x
    residuals_df = points_df.filter(params.isNotNull()).select(
        "line",
        centred_x.alias("x"),
        threshold.alias("limit"),
        (F.col("y") - centred_intercept - slope * centred_x).alias("residual"),
    )
    x = F.col("x")
    abs_residual = F.abs("residual")
    threshold = F.col("limit")
    clipped_abs_residual = F.least(abs_residual, threshold)
    clipped_residual = F.signum("residual") * clipped_abs_residual
    weights = {
        "inliers": (abs_residual <= threshold).cast("double"),
        "outliers": F.when(
            abs_residual > threshold, threshold / abs_residual
        ).otherwise(0.0),
    }
    terms_df = residuals_df.groupBy("line").agg(
        F.sum(clipped_abs_residual * (abs_residual - clipped_abs_residual / 2)).alias(
            "loss"
        ),
        F.array(F.sum(clipped_residual), F.sum(clipped_residual * x)).alias("pull"),
        *(
            F.array(F.sum(w), F.sum(w * x), F.sum(w * x * x)).alias(name)
            for name, w in weights.items()
        ),
    )
    return terms_df.collect()
