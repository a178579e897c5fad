"""Rank tests on any long-format table, one test per group.

Each test sorts its values once and derives its statistics from running counts, avoiding pairwise
comparisons. Null and NaN values are ignored, and tied values get their average rank.
"""

from collections.abc import Mapping, Sequence
from types import MappingProxyType
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, greatest, least

from cohortspark.functions.distributions import (
    chi_square_tail,
    exact_u_p_value,
    two_sided_normal_tail,
)
from cohortspark.functions.sql_text import columns, identifier
from cohortspark.operators.joins import join_null_safe
from cohortspark.operators.ordered import SortedGroups
from cohortspark.operators.quantiles import (
    exact_quantiles,
    is_number,
    quantile_aggregate,
)
from cohortspark.scratch import MaterializedResult, materialize

MAX_EXACT_ARM_SIZE = 8
MEDIAN = MappingProxyType({"median": 0.5})


class Arms(NamedTuple):
    """The column that assigns rows to the two arms, and the label of each arm. Rows in neither arm are ignored."""

    column: str
    yes: Any = "yes"
    no: Any = "no"


def select_arm_values[Rows: (DataFrame, MaterializedResult)](
    df: Rows, keep_cols: Sequence[str], arms: Arms, value_col: str
) -> Rows:
    """Select ``keep_cols``, ``is_yes`` and ``value`` for rows in either arm whose value is neither null nor NaN.

    A ``MaterializedResult`` is returned as one, so it can be sorted without being materialized again. Its row
    count becomes an upper bound.
    """
    if isinstance(df, MaterializedResult):
        return df._replace(rows=select_arm_values(df.rows, keep_cols, arms, value_col))
    arm = col(arms.column)
    valid_df = df.filter(arm.isin(arms.yes, arms.no)).filter(is_number(value_col))
    return valid_df.select(
        *keep_cols,
        (arm == arms.yes).alias("is_yes"),
        *columns(value=identifier(value_col)),
    )


def with_running_arm_counts(
    values: DataFrame | MaterializedResult, groups: Sequence[str], prefix: str = ""
) -> DataFrame:
    """Add running ``yes`` and ``no`` counts (see :meth:`SortedGroups.running`) to :func:`select_arm_values` output."""
    count_exprs = {f"{prefix}yes": "int(is_yes)", f"{prefix}no": "int(NOT is_yes)"}
    return (
        SortedGroups.of(values, groups, ["value"]).running("sum", **count_exprs).frame()
    )


def _scaled_rank_sum_of_squares(n: str, n_tied: str) -> str:
    """Build the SQL aggregate N^3 - sum(t^3) over tie groups of size t: twelve times the ranks' sum of squares.

    Summing row by row avoids floating-point cancellation, and gives exactly 0 if and only if all values are tied.
    """
    return f"sum(double(({n}) - ({n_tied})) * (({n}) + ({n_tied})))"


def u_statistics(
    df: DataFrame | MaterializedResult,
    groups: Sequence[str],
    arms: Arms,
    value_col: str,
    quantiles: Mapping[str, float] = MEDIAN,
) -> DataFrame:
    """Compute each group's arm sizes and quantiles, U for the yes arm, and the inputs to its null distribution."""
    running_counts = with_running_arm_counts(
        select_arm_values(df, groups, arms, value_col), groups
    )
    quantile_aggs = {
        f"{name}_{arm}": quantile_aggregate("value", arm, fraction)
        for name, fraction in quantiles.items()
        for arm in ("yes", "no")
    }
    return running_counts.groupBy(*groups).agg(
        *columns(
            n_yes="count_if(is_yes)",
            n_no="count_if(NOT is_yes)",
            **quantile_aggs,
            u="sum(IF(is_yes AND no_overall > 0, no_so_far - no_tied / 2, NULL))",
            has_ties="max(yes_tied + no_tied) > 1",
            rank_spread=_scaled_rank_sum_of_squares(
                "yes_overall + no_overall", "yes_tied + no_tied"
            ),
        )
    )


_U_MEAN = "double(n_yes) * n_no / 2"
_U_VARIANCE = (
    "try_divide(rank_spread * n_yes * n_no, 12D * (n_yes + n_no) * (n_yes + n_no - 1))"
)


def _with_u_p_value(stats_df: DataFrame) -> DataFrame:
    """Add ``is_exact`` and ``p_value`` to rows with n_yes, n_no, u, has_ties and rank_spread."""
    prepared = stats_df.selectExpr(
        "*",
        f"IF(u IS NULL, NULL, least(n_yes, n_no) <= {MAX_EXACT_ARM_SIZE} AND NOT has_ties) AS is_exact",
        f"greatest(0D, try_divide(abs(u - {_U_MEAN}) - 0.5D, sqrt({_U_VARIANCE}))) AS _z",
    )
    exact_p = exact_u_p_value(
        least("n_yes", "n_no"),
        greatest("n_yes", "n_no"),
        expr(f"IF(is_exact, least(u, 2 * {_U_MEAN} - u), NULL)"),
    )
    asymptotic_p = expr(f"IF(NOT is_exact, {two_sided_normal_tail('_z')}, NULL)")
    return prepared.withColumn("p_value", coalesce(exact_p, asymptotic_p)).drop(
        "_z", "has_ties", "rank_spread"
    )


def mann_whitney(
    df: DataFrame | MaterializedResult,
    groups: Sequence[str],
    arms: Arms,
    value_col: str,
    quantiles: Mapping[str, float] = MEDIAN,
) -> DataFrame:
    """Run the two-sided Mann-Whitney test in each group.

    Returns n_yes, n_no, median_yes, median_no, u, is_exact and p_value. ``u`` counts the pairs whose yes value
    is larger, with ties counting as 0.5. The p-value is exact if an arm has at most eight values and there are no
    ties; otherwise it uses the normal approximation with tie and continuity corrections. The last three columns are
    null for a group with an empty arm. Any other named ``quantiles`` are computed per arm from the same sort.
    """
    return _with_u_p_value(u_statistics(df, groups, arms, value_col, quantiles))


def mann_whitney_leave_one_out(
    df: DataFrame, groups: Sequence[str], subgroup_col: str, arms: Arms, value_col: str
) -> DataFrame:
    """Run the Mann-Whitney test in each group, leaving out one value of ``subgroup_col`` at a time.

    Only two sorts are needed: each subgroup's contribution to U and to the tie correction is derived from its
    ranks within the group and within the subgroup, then subtracted. Decimal arithmetic keeps the differences exact.
    """
    group_counts = with_running_arm_counts(
        select_arm_values(df, [*groups, subgroup_col], arms, value_col), groups
    )
    running_counts = with_running_arm_counts(
        group_counts, [*groups, subgroup_col], prefix="own_"
    ).selectExpr(
        "*",
        "CAST(yes_tied + no_tied AS decimal(14, 0)) AS tied",
        "CAST(own_yes_tied + own_no_tied AS decimal(14, 0)) AS own_tied",
        "CAST(2 * no_so_far - no_tied AS decimal(20, 0)) AS twice_wins",
        """2 * (yes_overall - yes_so_far) + yes_tied
           - 2 * (own_yes_overall - own_yes_so_far) - own_yes_tied AS twice_losses_to_others""",
    )
    subgroup_stats = running_counts.groupBy(*groups, subgroup_col).agg(
        *columns(
            n_yes="max(yes_overall) - count_if(is_yes)",
            n_no="max(no_overall) - count_if(NOT is_yes)",
            twice_u="sum(IF(is_yes, twice_wins, 0))",
            twice_u_lost="sum(IF(is_yes, twice_wins, twice_losses_to_others))",
            cubes="sum(tied * tied)",
            cubes_lost="sum(3 * tied * (tied - own_tied) + own_tied * own_tied)",
        )
    )
    subgroup_stats = materialize(subgroup_stats)
    group_totals = subgroup_stats.groupBy(*groups).agg(
        *columns(twice_u_all="sum(twice_u)", cubes_all="sum(cubes)")
    )
    sample_size = "CAST(n_yes + n_no AS decimal(14, 0))"
    leave_one_out_stats = join_null_safe(subgroup_stats, group_totals, groups).select(
        *groups,
        subgroup_col,
        "n_yes",
        "n_no",
        *columns(
            u="IF(least(n_yes, n_no) > 0, double(twice_u_all - twice_u_lost) / 2, NULL)",
            has_ties=f"cubes_all - cubes_lost > {sample_size}",
            rank_spread=f"double({sample_size} * {sample_size} * {sample_size} - (cubes_all - cubes_lost))",
        ),
    )
    return _with_u_p_value(leave_one_out_stats)


def van_elteren(
    df: DataFrame, groups: Sequence[str], stratum_col: str, arms: Arms, value_col: str
) -> DataFrame:
    """Run the stratified Mann-Whitney test, ranking within each stratum (van Elteren, 1960).

    Returns n_strata, n, z and the two-sided p_value. Strata with an empty arm are ignored.
    """
    stratum_stats = u_statistics(df, [*groups, stratum_col], arms, value_col).filter(
        "u IS NOT NULL"
    )
    weighted_deviation = f"sum((u - {_U_MEAN}) / (n_yes + n_no + 1))"
    variance = f"sum({_U_VARIANCE} / pow(n_yes + n_no + 1, 2))"
    pooled = stratum_stats.groupBy(*groups).agg(
        *columns(
            n_strata="count(*)",
            n="sum(n_yes + n_no)",
            z=f"coalesce(try_divide({weighted_deviation}, sqrt({variance})), 0D)",
        )
    )
    return pooled.select("*", *columns(p_value=two_sided_normal_tail("z")))


def heterogeneity_test(
    df: DataFrame, groups: Sequence[str], stratum_col: str, arms: Arms, value_col: str
) -> DataFrame:
    """Test for heterogeneity of the AUC across the strata of each group (Cochran's Q).

    Returns n_strata, the pooled ``auc``, q, ``i_squared`` (the proportion of variation not due to chance) and
    p_value, for groups with at least two informative strata. Strata are weighted using the null variance of
    U, which, unlike an estimated variance, is never 0 in a very small stratum.
    """
    stratum_stats = u_statistics(df, [*groups, stratum_col], arms, value_col).filter(
        "u IS NOT NULL AND rank_spread > 0"
    )
    effects = stratum_stats.selectExpr(
        "*",
        "u / n_yes / n_no - 0.5D AS effect",
        f"pow(2 * {_U_MEAN}, 2) / {_U_VARIANCE} AS weight",
    )
    pooled = effects.groupBy(*groups).agg(
        *columns(
            n_strata="count(*)",
            auc="0.5D + sum(weight * effect) / sum(weight)",
            q="greatest(0D, sum(weight * effect * effect) - pow(sum(weight * effect), 2) / sum(weight))",
        )
    )
    i_squared = "greatest(0D, 1 - try_divide(n_strata - 1, q))"
    return pooled.filter("n_strata > 1").select(
        "*", *columns(i_squared=i_squared, p_value=chi_square_tail("q", "n_strata - 1"))
    )


def kruskal_wallis(
    df: DataFrame, groups: Sequence[str], arm_col: str, value_col: str
) -> DataFrame:
    """Run the Kruskal-Wallis test across all arms in ``arm_col``, for each group with at least two arms.

    Returns n_arms, n, the tie-corrected statistic h and its chi-square p_value.
    """
    values = df.select(*groups, arm_col, value_col).filter(is_number(value_col))
    ranked = SortedGroups.of(values, groups, [value_col]).running("sum", n="1").frame()
    arm_stats = ranked.groupBy(*groups, arm_col).agg(
        *columns(
            size="count(*)",
            centred_rank_sum="sum(n_so_far - (n_tied + n_overall) / 2)",
            rank_spread=_scaled_rank_sum_of_squares("n_overall", "n_tied"),
        )
    )
    h_numerator = "12 * (sum(size) - 1) * sum(pow(centred_rank_sum, 2) / size)"
    test_stats = arm_stats.groupBy(*groups).agg(
        *columns(
            n_arms="count(*)",
            n="sum(size)",
            h=f"coalesce(try_divide({h_numerator}, sum(rank_spread)), 0D)",
        )
    )
    return test_stats.filter("n_arms > 1").select(
        "*", *columns(p_value=chi_square_tail("h", "n_arms - 1"))
    )


def wilcoxon_signed_rank(
    df: DataFrame, groups: Sequence[str], diff_col: str
) -> DataFrame:
    """Run the two-sided Wilcoxon signed-rank test on paired differences in each group, dropping zero differences.

    Returns n, median, w_plus and the p_value of the tie-corrected normal approximation.
    """
    diff_expr = identifier(diff_col)
    diffs = df.filter(f"{is_number(diff_col)} AND {diff_expr} != 0")
    diffs = diffs.select(*groups, *columns(change=diff_expr, size=f"abs({diff_expr})"))
    by_magnitude = SortedGroups.of(diffs, groups, ["size"])
    ranked = (
        by_magnitude.running("sum", n="1")
        .frame()
        .selectExpr("*", "n_so_far - (n_tied - 1) / 2 AS rank")
    )
    test_stats = ranked.groupBy(*groups).agg(
        *columns(
            w_plus="sum(IF(change > 0, rank, 0))",
            z="sum(sign(change) * rank) / sqrt(sum(rank * rank))",
        )
    )
    medians = exact_quantiles(by_magnitude.source, groups, "change", {"median": 0.5})
    return join_null_safe(medians, test_stats, groups).select(
        *groups, "n", "median", "w_plus", *columns(p_value=two_sided_normal_tail("z"))
    )
