"""Impute a missing core count from the other four, since a missing count inflates the sample's other percentages.

The model regresses each log count on the other four, with slopes shared across sample types and an intercept per
type. Subjects are assigned to folds by hash, and all predictions are out-of-fold. The five regressions use the
same cross products, so a single aggregation fits every population and fold.
"""

import numpy as np
from pyspark.sql import DataFrame

from cohortspark.functions.sql_text import (
    array,
    columns,
    dot_product,
    double_array_by_key,
    stack,
)
from cohortspark.models.moments import unpack
from cohortspark.operators.joins import join_many_to_one
from cohortspark.plans.cohorts import get_samples
from cohortspark.plans.frequencies import pivot_counts
from cohortspark.schema import CORE_POPULATIONS
from cohortspark.scratch import materialize
from cohortspark.sources.tables import TrialTables

_POPULATION_INDICES = range(len(CORE_POPULATIONS))
_INDEX_PAIRS = [
    (i, j) for i in _POPULATION_INDICES for j in _POPULATION_INDICES if i <= j
]
# Weight of the prior that shrinks each sample type's mean towards the overall mean.
_PRIOR_WEIGHT = 5
_RIDGE_PENALTY = 1e-3
_MIN_ERROR = 0.1


def impute_core_counts(tables: TrialTables, n_folds: int = 5) -> DataFrame:
    """Return ``observed`` and ``predicted`` for each sample and core population whose other four counts are positive.

    Each prediction comes from a model trained without that subject, so rows with an observed count show the
    out-of-sample error. The model is fitted twice: the second pass weights each sample by the inverse of its
    first-pass error, which makes the fit robust to mistyped counts.
    """
    key_cols = columns(
        kind="xxhash64(sample_type_id)", fold=f"pmod(xxhash64(subject_id), {n_folds:d})"
    )
    with_folds = (
        pivot_counts(tables)
        .join(get_samples(tables), "sample_id")
        .select("sample", *key_cols, *CORE_POPULATIONS)
    )
    log_exprs = {f"x{i}": f"ln({name})" for i, name in enumerate(CORE_POPULATIONS)}
    samples = materialize(with_folds).select("*", *columns(**log_exprs))

    other_folds = f"explode(array_remove(sequence(0L, {n_folds - 1:d}L), fold)) AS fold"
    training = samples.dropna(subset=list(log_exprs)).selectExpr(
        "kind", *log_exprs, other_folds
    )
    initial_fit = _FoldRegressions(training.selectExpr("*", "1D AS weight"), n_folds)
    mae_expr = f"({' + '.join(f'abs(x{i} - fitted{i})' for i in _POPULATION_INDICES)}) / {len(_POPULATION_INDICES)}"
    weighted = initial_fit.apply(training).selectExpr(
        "*", f"1 / greatest({mae_expr}, {_MIN_ERROR}D) AS weight"
    )

    unpivot_exprs = [
        (f"'{name}'", name, f"exp(fitted{i})")
        for i, name in enumerate(CORE_POPULATIONS)
    ]
    return (
        _FoldRegressions(weighted, n_folds)
        .apply(samples)
        .selectExpr(
            "sample", stack(unpivot_exprs, "population", "observed", "predicted")
        )
        .filter("predicted IS NOT NULL")
    )


class _FoldRegressions:
    """Weighted ridge regressions per fold. Each training row's ``fold`` identifies the model it is used to train."""

    def __init__(self, training: DataFrame, n_folds: int):
        sum_exprs = {
            "n": "sum(weight)",
            **{f"s{i}": f"sum(weight * x{i})" for i in _POPULATION_INDICES},
            **{f"s{i}_{j}": f"sum(weight * x{i} * x{j})" for i, j in _INDEX_PAIRS},
        }
        self._by_kind = materialize(
            training.groupBy("kind", "fold").agg(*columns(**sum_exprs))
        )
        pooled = self._by_kind.groupBy("fold").agg(
            *columns(
                means=array(f"sum(s{i}) / sum(n)" for i in _POPULATION_INDICES),
                scatter=array(
                    f"sum(s{i}_{j} - s{i} * s{j} / n)" for i, j in _INDEX_PAIRS
                ),
            )
        )
        self._means = dict.fromkeys(range(n_folds), np.zeros(len(_POPULATION_INDICES)))
        self._scatter = dict.fromkeys(
            range(n_folds),
            np.zeros((len(_POPULATION_INDICES), len(_POPULATION_INDICES))),
        )
        for fold, means, scatter in pooled.collect():
            self._means[fold], self._scatter[fold] = means, unpack(scatter)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``fitted<i>``, the prediction of each log count ``x<i>`` from the model for the row's fold."""
        model_params = {"overall": double_array_by_key("fold", self._means)}
        mean_exprs, fitted_exprs = {}, {}
        for i in _POPULATION_INDICES:
            model_params[f"slopes{i}"] = double_array_by_key(
                "fold", {fold: self._slopes(fold, i) for fold in self._scatter}
            )
            shrunk_mean = (
                f"(s{i} + {_PRIOR_WEIGHT} * overall[{i}]) / (n + {_PRIOR_WEIGHT})"
            )
            mean_exprs[f"level{i}"] = f"coalesce({shrunk_mean}, overall[{i}])"
            fitted_exprs[f"fitted{i}"] = f"level{i} + " + dot_product(
                f"slopes{i}",
                (f"x{j} - level{j}" for j in _POPULATION_INDICES if j != i),
            )
        return (
            join_many_to_one(
                df, self._by_kind, ["kind", "fold"], "left", spread_by="x0"
            )
            .select("*", *columns(**model_params))
            .select("*", *columns(**mean_exprs))
            .select(*df.columns, *columns(**fitted_exprs))
        )

    def _slopes(self, fold: int, target: int) -> np.ndarray:
        """Solve for the ridge regression slopes of population ``target`` in the given fold.

        The penalty shrinks towards equal slopes, so without training data the prediction is the geometric mean.
        """
        scatter = self._scatter[fold]
        predictors = np.delete(_POPULATION_INDICES, target)
        penalised = scatter[np.ix_(predictors, predictors)] + _RIDGE_PENALTY * np.eye(
            len(predictors)
        )
        return np.linalg.lstsq(
            penalised, scatter[predictors, target] + _RIDGE_PENALTY / len(predictors)
        )[0]
