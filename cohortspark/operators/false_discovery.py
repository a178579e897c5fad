"""False discovery rate correction for multiple testing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from cohortspark.functions.sql_text import columns
from cohortspark.operators.ordered import SortedGroups

DEFAULT_ALPHA = 0.05


def benjamini_hochberg(
    tests: DataFrame,
    family_cols: Sequence[str] = (),
    into: str = "p_adj",
    *,
    small_families: bool = False,
) -> DataFrame:
    """Adjust ``p_value`` within each family of tests (Benjamini and Hochberg, 1995).

    Null p-values stay null and are excluded from the test count. Families can be of any size. If their size is
    bounded, for example by the panel, set ``small_families`` to skip materializing the input.
    """
    sort_groups = SortedGroups.of_small if small_families else SortedGroups.of
    with_sort_key = tests.selectExpr("*", "coalesce(-p_value, 1D) AS _descending")
    rank_expr = "_tests_overall - _tests_so_far + _tests_tied"
    with_running_min = (
        sort_groups(with_sort_key, family_cols, ["_descending"])
        .running("sum", _tests="int(p_value IS NOT NULL)")
        .running("min", _scaled=f"p_value * try_divide(_tests_overall, {rank_expr})")
        .frame()
    )
    adjusted_expr = "IF(p_value IS NULL, NULL, least(1D, _scaled_so_far))"
    return with_running_min.select(*tests.columns, *columns(**{into: adjusted_expr}))


def flag_significant(
    tests: DataFrame,
    family_cols: Sequence[str] = (),
    alpha: float = DEFAULT_ALPHA,
    *,
    small_families: bool = False,
) -> DataFrame:
    """Add ``p_adj`` and a ``significant`` flag that is true when ``p_adj`` is strictly below ``alpha``."""
    is_significant = coalesce(col("p_adj") < alpha, lit(False))
    return benjamini_hochberg(
        tests, family_cols, small_families=small_families
    ).withColumn("significant", is_significant)
