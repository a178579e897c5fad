"""A negative-binomial model of counts with two nested random effects, one model per group.

    log E[count] = log(exposure) + intercept + effect * treated + site effect + cluster effect
    Var[count] = E[count] + dispersion * E[count]^2

It is fitted by penalised quasi-likelihood (Breslow and Clayton, 1993) with Schall's (1991) variance updates.
The random effects are never collected to the driver. In each pass, tasks solve for the cluster effects at the current
parameters and aggregate the results by site. Spark then eliminates the site effects from these sums, leaving a few
statistics per group that determine its Newton step.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from cohortspark.functions.sql_text import array, columns, double_array_by_key
from cohortspark.models.moments import symmetric_matrix, unpack
from cohortspark.operators.joins import join_many_to_one
from cohortspark.scratch import materialize
from cohortspark.session import create_small_dataframe

MIN_CLUSTERS_PER_ARM = 5

# Convergence tolerances for the per-pass change in the test statistic and in the variances (relative to cluster noise).
_SETTLED_TEST, _SETTLED_VARIANCES = 2e-3, 1e-2
_VARIANCE_RANGE = (1e-8, 100.0)
_EXPOSURE_CLASSES_PER_DOUBLING = 4
_SITE_COLUMNS = ["group", "site", "site_effect", "var_site"]
_SITE_SUMS = (
    # Gradient and information for the site intercept and the treatment effect, with the cluster effects eliminated.
    "score",
    "treated_score",
    "information",
    "mixed_information",
    "treated_information",
    # Per variance component: the sum of squares, its degrees of freedom, and their overlap with the site effect.
    "cluster_squares",
    "cluster_freedom",
    "cluster_overlap",
    "residual_squares",
    "residual_freedom",
    "residual_overlap",
)
_PARAMETERS = (
    "intercept",
    "effect",
    "dispersion",
    "var_site",
    "var_cluster",
    "intercept_step",
    "effect_step",
)
_RESULT_SCHEMA = (
    "group bigint, n_rows bigint, n_clusters bigint, n_sites bigint, intercept double, effect double, "
    "se double, dispersion double, var_site double, var_cluster double, status string"
)


def fit_negative_binomial(df: DataFrame, max_passes: int = 60) -> DataFrame:
    """Fit the model to rows of group, site, cluster (integers), treated (boolean), count and a positive exposure.

    Returns each group's sample sizes, its intercept and ``effect`` with standard error ``se``, the dispersion and both
    variances. The estimates are null unless ``status`` is ``converged``. The status is ``too_few_clusters`` if an arm
    has too few clusters with a positive count, and ``not_converged`` if the fit has not converged after ``max_passes``.
    The number of groups should be small; there may be any number of sites and clusters.
    """
    clusters = materialize(_aggregate_cluster_moments(df))
    fits = {
        group_stats.group: _GroupFitState(group_stats)
        for group_stats in _describe_groups(clusters).collect()
    }
    sites = None
    for _ in range(max_passes):
        active_parameters = {
            group: fit.parameters()
            for group, fit in fits.items()
            if fit.status == "not_converged"
        }
        if not active_parameters:
            break
        sites = materialize(_update_sites(clusters, sites, active_parameters))
        for sums in _aggregate_group_sums(sites).collect():
            fits[sums.group].advance(sums)
    return create_small_dataframe(
        df.sparkSession,
        [(group, *fit.summary()) for group, fit in fits.items()],
        _RESULT_SCHEMA,
    )


def _aggregate_cluster_moments(df: DataFrame) -> DataFrame:
    """Aggregate to one row per cluster, with a cell of moments for each arm and narrow exposure bin.

    All rows in a cell have the same weight in the fit. This keeps the estimating equations unbiased and limits each
    cluster to a few hundred cells, regardless of its row count. ``rate`` is the count per unit of exposure. Its
    Poisson variance is its mean times ``grain``, the inverse exposure.
    """
    exposure_bin_expr = f"floor({_EXPOSURE_CLASSES_PER_DOUBLING} * log2(exposure))"
    cells = df.groupBy(
        "group",
        "site",
        "cluster",
        "treated",
        *columns(exposure_class=exposure_bin_expr),
    ).agg(
        *columns(
            n="count(*)",
            rate="avg(count / exposure)",
            scatter="var_pop(count / exposure)",
            grain="avg(1 / exposure)",
        )
    )
    return cells.groupBy("group", "site", "cluster").agg(
        *columns(
            cells="collect_list(struct(double(treated) AS treated, n, rate, scatter, grain))",
            n_rows="sum(n)",
            rate="sum(n * rate) / sum(n)",
            seen_treated="some(treated AND rate > 0)",
            seen_untreated="some(NOT treated AND rate > 0)",
        )
    )


def _describe_groups(clusters: DataFrame) -> DataFrame:
    return clusters.groupBy("group").agg(
        *columns(
            n_rows="sum(n_rows)",
            n_clusters="count(*)",
            n_sites="count(DISTINCT site)",
            mean_rate="avg(rate)",
            smaller_arm="least(count_if(seen_treated), count_if(seen_untreated))",
        )
    )


def _update_sites(
    clusters: DataFrame, sites: DataFrame | None, parameters: dict[int, list[float]]
) -> DataFrame:
    """Run one pass over the clusters and return each site's updated effect, its sums, and the terms of its next step.

    A site's step is its own Newton step, ``pull``, minus the part absorbed by the intercept and treatment effect steps.
    """
    parameter_exprs = {name: f"parameters[{i}]" for i, name in enumerate(_PARAMETERS)}
    df = clusters.select(
        "*", *columns(parameters=double_array_by_key("group", parameters))
    )
    df = df.where("parameters IS NOT NULL").select(
        "group", "site", "cluster", "cells", *columns(**parameter_exprs)
    )
    site_effect_expr = "0D"
    if sites is not None:
        prev_sites = sites.selectExpr(
            "group",
            "site",
            "site_effect AS before",
            "pull",
            "per_intercept",
            "per_effect",
        )
        df = join_many_to_one(df, prev_sites, ["group", "site"], spread_by="cluster")
        step_expr = "pull - per_intercept * intercept_step - per_effect * effect_step"
        site_effect_expr = f"before + greatest(-1D, least(1D, {step_expr}))"

    schema = ", ".join(
        [
            "group bigint, site bigint",
            *(f"{name} double" for name in (*_SITE_COLUMNS[2:], *_SITE_SUMS)),
        ]
    )
    partial_sums = df.select("*", *columns(site_effect=site_effect_expr)).mapInArrow(
        _sum_sites, schema
    )
    site_sums = partial_sums.groupBy(*_SITE_COLUMNS).agg(
        *columns(**{name: f"sum({name})" for name in _SITE_SUMS})
    )
    step_cols = columns(
        pull="(score - site_effect / var_site) / precision",
        per_intercept="information / precision",
        per_effect="mixed_information / precision",
    )
    return site_sums.selectExpr("*", "information + 1 / var_site AS precision").select(
        "*", *step_cols
    )


def _aggregate_group_sums(sites: DataFrame) -> DataFrame:
    """Aggregate the sums for each group's step. Cluster and residual degrees of freedom exclude the site effects' share."""
    information_exprs = (
        "information * (1 - per_intercept)",
        "mixed_information * (1 - per_intercept)",
        "treated_information - mixed_information * per_effect",
    )
    return sites.groupBy("group").agg(
        *columns(
            gradient="array(sum(score - information * pull), sum(treated_score - mixed_information * pull))",
            curvature=array(f"sum({term})" for term in information_exprs),
            level_information="sum(information)",
            residual_squares="sum(residual_squares)",
            site_squares=symmetric_matrix(
                "sum({} * {})", ["(site_effect + pull)", "per_intercept", "per_effect"]
            ),
            cluster_squares="sum(cluster_squares)",
            residual_freedom="sum(residual_freedom - residual_overlap / precision)",
            site_freedom="sum(per_intercept)",
            cluster_freedom="sum(cluster_freedom - cluster_overlap / precision)",
        )
    )


class _GroupFitState:
    """The current estimates of one group's intercept, treatment effect and variance components."""

    def __init__(self, group_stats: Row):
        self._sizes = group_stats
        has_enough_clusters = group_stats.smaller_arm >= MIN_CLUSTERS_PER_ARM
        self.status = "not_converged" if has_enough_clusters else "too_few_clusters"
        self._beta = np.array(
            [np.log(group_stats.mean_rate) if has_enough_clusters else 0.0, 0.0]
        )
        self._step = np.zeros(2)
        self._dispersion = 0.1
        self._var_site = 0.05
        self._var_cluster = 0.1
        self._last_pull = np.zeros(3)
        self._gain = np.ones(3)
        self._se = np.inf

    def parameters(self) -> list[float]:
        """Return the current parameter values in ``_PARAMETERS`` order."""
        return [
            *self._beta,
            self._dispersion,
            self._var_site,
            self._var_cluster,
            *self._step,
        ]

    def advance(self, sums: Row) -> None:
        """Take a Newton step, then update the variances."""
        covariance = np.linalg.inv(unpack(sums.curvature))
        self._step = covariance @ sums.gradient
        self._beta = self._beta + self._step.clip(-1, 1)

        site_terms = np.append(1, -self._step)
        observed = (
            sums.residual_squares,
            site_terms @ unpack(sums.site_squares) @ site_terms,
            sums.cluster_squares,
        )
        expected = (
            sums.residual_freedom,
            sums.site_freedom * self._var_site,
            sums.cluster_freedom * self._var_cluster,
        )
        prev_variances, new_variances = self._update_variances(
            np.divide(observed, expected)
        )

        prev_se, self._se = self._se, np.sqrt(covariance[1, 1])
        cluster_noise = self._sizes.n_clusters / sums.level_information
        test_stat_change = max(abs(self._step[1]), abs(prev_se - self._se)) / self._se
        if (
            test_stat_change < _SETTLED_TEST
            and np.abs(new_variances - prev_variances).max() / cluster_noise
            < _SETTLED_VARIANCES
        ):
            self.status = "converged"

    def _update_variances(self, ratios: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scale each variance by its ratio of observed to expected sum of squares, and return the old and new values.

        Convergence is slow near zero, so the step size grows while successive updates have the same sign.
        """
        log_ratios = np.log(np.maximum(ratios, 1e-3))
        self._gain = np.where(log_ratios * self._last_pull > 0, 1.5 * self._gain, 1)
        self._last_pull = log_ratios
        prev_variances = np.array([self._dispersion, self._var_site, self._var_cluster])
        new_variances = np.clip(
            prev_variances * np.exp(np.clip(self._gain * log_ratios, -1.5, 1.5)),
            *_VARIANCE_RANGE,
        )
        self._dispersion, self._var_site, self._var_cluster = new_variances
        return prev_variances, new_variances

    def summary(self) -> tuple:
        estimates = [
            *self._beta,
            self._se,
            self._dispersion,
            self._var_site,
            self._var_cluster,
        ]
        sizes = self._sizes.n_rows, self._sizes.n_clusters, self._sizes.n_sites
        return (
            *sizes,
            *(estimates if self.status == "converged" else [None] * len(estimates)),
            self.status,
        )


def _sum_sites(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        clusters = (
            batch.drop_columns("cells")
            .to_pandas()
            .eval("level = intercept + site_effect")
            .set_index(_SITE_COLUMNS)
        )
        site_sums = (
            _solve_cluster_effects(batch["cells"], clusters)
            .groupby(level=_SITE_COLUMNS)
            .sum()
        )
        yield pa.RecordBatch.from_pandas(site_sums.reset_index())


def _solve_cluster_effects(
    cells: pa.ListArray, parameters: pd.DataFrame
) -> pd.DataFrame:
    """Solve for the conditional mode of each cluster effect, and return each cluster's contribution to its site's sums."""
    cluster_idx = cells.value_parent_indices().to_numpy()
    treated, n, rate, rate_variance, inv_exposure = (
        field.to_numpy() for field in cells.flatten().flatten()
    )
    site_intercept, treatment_effect, dispersion = (
        parameters[name].to_numpy()[cluster_idx]
        for name in ("level", "effect", "dispersion")
    )
    prior_precision = 1 / parameters.var_cluster.to_numpy()
    sum_by_cluster = partial(np.bincount, cluster_idx)

    cluster_effects = np.zeros(len(parameters))
    for _ in range(50):
        mean = np.exp(
            site_intercept + treatment_effect * treated + cluster_effects[cluster_idx]
        )
        var_to_mean = inv_exposure + dispersion * mean
        score = n * (rate - mean) / var_to_mean
        weight = n * mean / var_to_mean
        curvature = (
            sum_by_cluster(weight * (inv_exposure + dispersion * rate) / var_to_mean)
            + prior_precision
        )
        step = (sum_by_cluster(score) - prior_precision * cluster_effects) / curvature
        if np.abs(step).max() < 1e-7:
            break
        cluster_effects += step.clip(-1, 1)

    information = sum_by_cluster(weight)
    treated_information = sum_by_cluster(weight * treated)
    precision = information + prior_precision
    overdispersion_share = dispersion * mean / var_to_mean
    sums = {
        "score": sum_by_cluster(score),
        "treated_score": sum_by_cluster(score * treated),
        "information": information * prior_precision / precision,
        "mixed_information": treated_information * prior_precision / precision,
        "treated_information": treated_information
        * (1 - treated_information / precision),
        "cluster_squares": np.square(cluster_effects),
        "cluster_freedom": information / precision,
        "cluster_overlap": np.square(information / precision) * prior_precision,
        "residual_squares": sum_by_cluster(
            overdispersion_share
            * n
            * (np.square(rate - mean) + rate_variance)
            / (mean * var_to_mean)
        ),
        "residual_freedom": sum_by_cluster(
            overdispersion_share * (n - weight / precision[cluster_idx])
        ),
        "residual_overlap": sum_by_cluster(overdispersion_share * weight)
        * np.square(prior_precision / precision),
    }
    return pd.DataFrame(sums, index=parameters.index, columns=_SITE_SUMS)
