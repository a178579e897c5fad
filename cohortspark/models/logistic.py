"""Fit multiple logistic regressions at once using Newton's method.

Each pass over the data is one aggregation that computes the gradient and information matrix of every model
still being fitted. MLlib would rescan the data for each model, and would report huge coefficients where
no estimate exists.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row

from cohortspark.errors import NotConvergedError
from cohortspark.functions.sql_text import (
    array,
    columns,
    dot_product,
    double_array_by_key,
)
from cohortspark.models.moments import is_singular, symmetric_matrix, unpack

_STEP_TOLERANCE = 1e-8


@dataclass(frozen=True)
class LogisticFit:
    """Class counts and estimates (intercept first). The estimates are None if there is no unique finite solution."""

    n_positive: int
    n_negative: int
    coefficients: np.ndarray | None = None
    standard_errors: np.ndarray | None = None


class _NewtonSolver:
    """Newton solver for one model. Features are standardised so that tolerances do not depend on their units."""

    def __init__(self, summary: Row, ridge: float):
        self.fit = LogisticFit(summary.n_positive, summary.n_negative)
        self.centre = np.array(summary.means)
        self.scale = np.array([sd or 1.0 for sd in summary.deviations])
        self.beta = np.zeros(1 + len(self.centre))
        self.is_done = False
        self._penalty = np.diag([0.0] + [ridge] * len(self.centre))
        self._best_beta = self.beta
        self._best_objective = -math.inf

    def advance(self, sums: Row) -> None:
        objective = sums.log_likelihood - self.beta @ self._penalty @ self.beta / 2
        if objective < self._best_objective * (1 + 1e-10):
            self.beta = (self.beta + self._best_beta) / 2
            return
        self._best_beta, self._best_objective = self.beta, objective

        information = unpack(sums.information) + self._penalty
        # Under class separation, either the information matrix becomes singular or every row is classified correctly.
        is_separated = not self._penalty.any() and objective > -math.log(2)
        if is_separated or is_singular(
            information, self.fit.n_positive + self.fit.n_negative
        ):
            self.is_done = True
            return
        covariance = np.linalg.inv(information)
        step = covariance @ (sums.gradient - self._penalty @ self.beta)
        self.beta = self.beta + step
        if np.abs(step).max() < _STEP_TOLERANCE:
            self._finish(covariance)

    def _finish(self, covariance: np.ndarray) -> None:
        to_original_scale = np.diag([1, *(1 / self.scale)])
        to_original_scale[0, 1:] = -self.centre / self.scale
        standard_errors = np.sqrt(
            np.diag(to_original_scale @ covariance @ to_original_scale.T)
        )
        self.fit = LogisticFit(
            self.fit.n_positive,
            self.fit.n_negative,
            to_original_scale @ self.beta,
            standard_errors,
        )
        self.is_done = True


def fit_logistic(
    df: DataFrame,
    model_col: str,
    label_col: str,
    feature_cols: Sequence[str],
    *,
    fewest: int = 1,
    ridge: float = 0.0,
    max_passes: int = 100,
) -> dict[int, LogisticFit]:
    """Regress the boolean ``label_col`` on ``feature_cols``, fitting one model per value of the integer ``model_col``.

    Models with fewer than ``fewest`` rows in either class are skipped. The number of models should be small, and
    ``df`` should be cheap to rescan. ``ridge`` is the L2 penalty on the standardised slopes. Raises
    :class:`NotConvergedError` if a model has neither converged nor been found to have no estimate after ``max_passes``.
    """
    summaries = df.groupBy(model_col).agg(
        *columns(
            n_positive=f"count_if({label_col})",
            n_negative=f"count_if(NOT {label_col})",
            means=array(f"avg({name})" for name in feature_cols),
            deviations=array(f"stddev_pop({name})" for name in feature_cols),
        )
    )
    eligible_df = summaries.filter(f"least(n_positive, n_negative) >= {fewest:d}")
    solvers = {
        summary[model_col]: _NewtonSolver(summary, ridge)
        for summary in eligible_df.collect()
    }
    n_passes = 0
    while active_solvers := {
        key: solver for key, solver in solvers.items() if not solver.is_done
    }:
        if n_passes == max_passes:
            raise NotConvergedError(
                f"The fit for {model_col} {sorted(active_solvers)} did not settle in {max_passes} passes."
            )
        n_passes += 1
        for sums in _likelihood_sums(
            df, model_col, label_col, feature_cols, active_solvers
        ).collect():
            active_solvers[sums[model_col]].advance(sums)
    return {key: solver.fit for key, solver in solvers.items()}


def _likelihood_sums(
    df: DataFrame,
    model_col: str,
    label_col: str,
    feature_cols: Sequence[str],
    solvers: Mapping[int, _NewtonSolver],
) -> DataFrame:
    parameter_exprs = {
        name: double_array_by_key(
            model_col, {key: getattr(solver, name) for key, solver in solvers.items()}
        )
        for name in ("beta", "centre", "scale")
    }
    standardised = {
        f"x{i}": f"({name} - centre[{i}]) / scale[{i}]"
        for i, name in enumerate(feature_cols)
    }
    terms = ["1", *standardised]
    return (
        df.select("*", *columns(**parameter_exprs))
        .filter("beta IS NOT NULL")
        .select(
            model_col,
            "beta",
            *columns(side=f"IF({label_col}, 1D, -1D)", **standardised),
        )
        .selectExpr("*", f"side * {dot_product('beta', terms)} AS margin")
        .selectExpr(
            "*",
            "side / (1 + exp(margin)) AS residual",
            "1 / (2 + 2 * cosh(margin)) AS weight",
        )
        .groupBy(model_col)
        .agg(
            *columns(
                log_likelihood="sum(least(margin, 0) - log1p(exp(-abs(margin))))",
                gradient=array(f"sum(residual * {term})" for term in terms),
                information=symmetric_matrix("sum(weight * {} * {})", terms),
            )
        )
    )
