"""Per-group ROC analysis of two arms: the area under the curve (AUC) and the optimal cutoff."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from cohortspark.functions.sql_text import columns, double_array
from cohortspark.operators.rank_tests import (
    Arms,
    select_arm_values,
    with_running_arm_counts,
)

_ARM_SIZES = {"n_yes": "count_if(is_yes)", "n_no": "count_if(NOT is_yes)"}

# The error in each arm's CDF is at most 1 / (2 * 250) + 1 / 1000, so the AUC error is at most 0.006.
_SKETCH_POINTS = 250
_SKETCH_ACCURACY = 1000


def _running_counts_with_both_arms(
    df: DataFrame, groups: Sequence[str], arms: Arms, value_col: str
) -> DataFrame:
    running_counts = with_running_arm_counts(
        select_arm_values(df, groups, arms, value_col), groups
    )
    return running_counts.where("yes_overall > 0 AND no_overall > 0")


def roc_area(
    df: DataFrame, groups: Sequence[str], arms: Arms, value_col: str
) -> DataFrame:
    """Compute the exact AUC for each group with both arms.

    ``auc`` is the probability that a yes value exceeds a no value, with ties counting as 0.5. ``se`` is its
    DeLong (1988) standard error, which requires at least two values in each arm.
    """
    placements = _running_counts_with_both_arms(df, groups, arms, value_col).selectExpr(
        "*",
        "IF(is_yes, (no_so_far - no_tied / 2) / no_overall, NULL) AS yes_placement",
        "IF(is_yes, NULL, (yes_so_far - yes_tied / 2) / yes_overall) AS no_placement",
    )
    variances = (
        f"try_divide(var_samp({arm}_placement), count({arm}_placement))"
        for arm in ("yes", "no")
    )
    return placements.groupBy(*groups).agg(
        *columns(
            **_ARM_SIZES, auc="avg(yes_placement)", se=f"sqrt({' + '.join(variances)})"
        )
    )


def _auc_from_quantiles(yes_points: pd.Series, no_points: pd.Series) -> pd.Series:
    def compute_auc(yes: np.ndarray, no: np.ndarray) -> float:
        return np.mean(no.searchsorted(yes, "left") + no.searchsorted(yes, "right")) / (
            2 * len(no)
        )

    return pd.Series(map(compute_auc, yes_points, no_points), dtype="float64")


def approximate_roc_area(
    df: DataFrame, groups: Sequence[str], arms: Arms, value_col: str
) -> DataFrame:
    """Approximate ``auc`` to within 0.01 without sorting or shuffling the input rows.

    Each arm is reduced to evenly spaced quantiles by a mergeable sketch. The bound is on rank error, so it
    holds regardless of the scale of the values or the number of ties.
    """
    fractions = double_array((i + 0.5) / _SKETCH_POINTS for i in range(_SKETCH_POINTS))

    def build_sketch_expr(arm_filter: str) -> str:
        return f"percentile_approx(IF({arm_filter}, value, NULL), {fractions}, {_SKETCH_ACCURACY})"

    sketches = (
        select_arm_values(df, groups, arms, value_col)
        .groupBy(*groups)
        .agg(
            *columns(
                **_ARM_SIZES,
                yes_points=build_sketch_expr("is_yes"),
                no_points=build_sketch_expr("NOT is_yes"),
            )
        )
        .where("n_yes > 0 AND n_no > 0")
    )
    auc = pandas_udf(_auc_from_quantiles, DoubleType())("yes_points", "no_points")
    return sketches.select(*groups, *_ARM_SIZES, auc.alias("auc"))


def find_optimal_cutoff(
    df: DataFrame, groups: Sequence[str], arms: Arms, value_col: str
) -> DataFrame:
    """Find the cutoff in each group that maximizes Youden's index, the distance between the two arms' CDFs.

    ``direction`` is the side of ``cutoff`` classified as yes, and ``sensitivity`` and ``specificity`` describe
    that classification. Candidates are compared using exact arithmetic, with ties broken by the smallest value.
    """
    to_decimal = "CAST({} AS decimal(18, 0))".format
    scaled_cdf_diff = f"{to_decimal('no_so_far')} * {to_decimal('yes_overall')} - {to_decimal('yes_so_far')} * {to_decimal('no_overall')}"
    candidates = _running_counts_with_both_arms(df, groups, arms, value_col).selectExpr(
        "*",
        f"{scaled_cdf_diff} AS gap",
        "yes_so_far / yes_overall AS yes_below",
        "no_so_far / no_overall AS no_below",
    )
    best_candidate = "min(struct(-abs(gap) AS closeness, value, gap >= 0 AS is_above, yes_below, no_below))"
    return (
        candidates.groupBy(*groups)
        .agg(*columns(**_ARM_SIZES, best=best_candidate))
        .select(
            *groups,
            *_ARM_SIZES,
            *columns(
                cutoff="best.value",
                direction="IF(best.is_above, 'above', 'at_or_below')",
                sensitivity="IF(best.is_above, 1 - best.yes_below, best.yes_below)",
                specificity="IF(best.is_above, best.no_below, 1 - best.no_below)",
            ),
        )
    )
