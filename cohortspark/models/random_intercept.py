"""Random-intercept linear mixed model, fitted by maximum likelihood in a single pass.

The sufficient statistics are the cross products of the rows and of the cluster sums, aggregated by cluster
size. N rows have fewer than sqrt(2N) distinct cluster sizes, so the optimisation runs on a very small table.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from cohortspark.functions.sql_text import array, columns
from cohortspark.models.moments import is_singular, symmetric_matrix, unpack

_VARIANCE_RATIOS = np.concatenate([[0], np.logspace(-9, 14, 93)])


def fit_random_intercept(
    df: DataFrame,
    group_cols: Sequence[str],
    cluster_col: str,
    outcome: str,
    features: Sequence[str],
) -> DataFrame:
    """Regress ``outcome`` on an intercept and the SQL expressions ``features`` within each group.

    Returns n_rows, n_clusters, n_repeated (clusters with more than one row) and the array ``estimates``, which
    holds the coefficients followed by the cluster and error variances. ``estimates`` is null if the likelihood
    has no unique maximum.
    """
    terms = ["1D", *(f"double({term})" for term in (*features, outcome))]
    sum_exprs = {f"sum_{i}": f"sum({term})" for i, term in enumerate(terms)}
    cluster_stats = df.groupBy(*group_cols, cluster_col).agg(
        *columns(
            size="count(*)",
            products=symmetric_matrix("sum({} * {})", terms),
            **sum_exprs,
        )
    )
    n_products = len(terms) * (len(terms) + 1) // 2
    size_stats = cluster_stats.groupBy(*group_cols, "size").agg(
        *columns(
            n_clusters="count(*)",
            products=array(f"sum(products[{i}])" for i in range(n_products)),
            between=symmetric_matrix("sum({} * {} / size)", list(sum_exprs)),
        )
    )
    group_stats = size_stats.groupBy(*group_cols).agg(
        *columns(
            n_rows="sum(size * n_clusters)",
            n_clusters="sum(n_clusters)",
            n_repeated="sum(IF(size > 1, n_clusters, 0))",
            by_size="sort_array(collect_list(struct(size, n_clusters, products, between)))",
        )
    )
    return group_stats.withColumn(
        "estimates", pandas_udf(_maximise_likelihoods, "array<double>")("by_size")
    ).drop("by_size")


def _maximise_likelihoods(by_size: pd.Series) -> pd.Series:
    return by_size.map(
        lambda stats: _ProfileLikelihood(pd.DataFrame(list(stats))).maximise()
    )


class _ProfileLikelihood:
    """Likelihood as a function of the cluster-to-error variance ratio, with all other parameters profiled out."""

    def __init__(self, by_size: pd.DataFrame):
        self._sizes = by_size["size"].to_numpy(float)
        self._n_clusters = by_size["n_clusters"].to_numpy(float)
        self._n_rows = self._sizes @ self._n_clusters
        products = sum(map(unpack, by_size["products"]))
        self._units = np.sqrt(np.where(np.diag(products) > 0, np.diag(products), 1))
        self._products = products / np.outer(self._units, self._units)
        self._between = np.array(list(map(unpack, by_size["between"]))) / np.outer(
            self._units, self._units
        )
        self._within = self._products - self._between.sum(axis=0)

    def maximise(self) -> list[float] | None:
        if is_singular(self._products[:-1, :-1], 1) or not self._has_error_variance():
            return None
        is_decreasing = [self._slope(ratio) < 0 for ratio in _VARIANCE_RATIOS]
        sign_changes = [
            i
            for i in range(1, len(is_decreasing))
            if is_decreasing[i - 1] and not is_decreasing[i]
        ]
        minima = [
            self._turning_point(_VARIANCE_RATIOS[i - 1], _VARIANCE_RATIOS[i])
            for i in sign_changes
        ]
        ratio = min([0.0, *minima], key=self._deviance)
        beta, rss = self._regress(ratio)
        error_variance = rss * self._units[-1] ** 2 / self._n_rows
        return [
            *(beta * self._units[-1] / self._units[:-1]),
            ratio * error_variance,
            error_variance,
        ]

    def _has_error_variance(self) -> bool:
        """Check that the features leave some within-cluster variance; otherwise the likelihood is unbounded."""
        eigenvalues, eigenvectors = np.linalg.eigh(self._within[:-1, :-1])
        is_nonzero = eigenvalues > 1e-12
        explained = np.square(self._within[-1, :-1] @ eigenvectors[:, is_nonzero]) @ (
            1 / eigenvalues[is_nonzero]
        )
        return self._within[-1, -1] - explained > 1e-13

    def _regress(self, ratio: float) -> tuple[np.ndarray, float]:
        weighted = self._within + np.tensordot(
            1 / (1 + self._sizes * ratio), self._between, axes=1
        )
        beta = np.linalg.lstsq(weighted[:-1, :-1], weighted[:-1, -1])[0]
        return beta, weighted[-1, -1] - weighted[-1, :-1] @ beta

    def _deviance(self, ratio: float) -> float:
        return self._n_rows * np.log(
            self._regress(ratio)[1]
        ) + self._n_clusters @ np.log1p(self._sizes * ratio)

    def _slope(self, ratio: float) -> float:
        beta, rss = self._regress(ratio)
        contrast = np.append(-beta, 1)
        shrinkage = 1 / (1 + self._sizes * ratio)
        between_rss = self._between @ contrast @ contrast
        return (self._sizes * shrinkage) @ (
            self._n_clusters - self._n_rows * shrinkage * between_rss / rss
        )

    def _turning_point(self, low: float, high: float) -> float:
        for _ in range(45):
            midpoint = (low + high) / 2
            low, high = (
                (midpoint, high) if self._slope(midpoint) < 0 else (low, midpoint)
            )
        return midpoint
