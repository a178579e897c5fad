"""Comparisons of relative population frequencies between responders and non-responders.

The Mann-Whitney U test is used because frequencies are bounded and rarely normally distributed. P-values are
adjusted for multiple testing. Unless noted otherwise, each sample is one observation, so a subject's repeated
samples are treated as independent; see :mod:`cohortspark.plans.robustness` for checks without that assumption.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from cohortspark.functions.arithmetic import round_half_even
from cohortspark.functions.sql_text import literal, stack
from cohortspark.operators.false_discovery import (
    DEFAULT_ALPHA,
    benjamini_hochberg,
    flag_significant,
)
from cohortspark.operators.quantiles import QUARTILES, BoxPlot
from cohortspark.operators.rank_tests import Arms, kruskal_wallis, mann_whitney
from cohortspark.plans.cohorts import (
    COHORT_ID_COLUMNS,
    COHORT_NAME_COLUMNS,
    DEFAULT_COHORT,
    Cohort,
    get_enriched_samples,
    get_samples_with_outcome,
)
from cohortspark.plans.frequencies import (
    cohort_shares,
    get_sample_counts,
    build_population_pairs,
    shares,
    with_pair_names,
)
from cohortspark.schema import HAS_OUTCOME, TIME
from cohortspark.scratch import MaterializedResult, materialize, materialize_with_count
from cohortspark.sources.tables import TrialTables

RESPONSE_ARMS = Arms("response", yes="yes", no="no")
ARM_COLUMN_ALIASES = {
    "n_yes": "n_resp",
    "n_no": "n_nonresp",
    "median_yes": "median_resp",
    "median_no": "median_nonresp",
}
TEST_COLUMNS = ("n_resp", "n_nonresp", "u", "p_value")
BOX_PLOT_GROUP_COLUMNS = ("population", "response")


def compare_arms(
    data: DataFrame | MaterializedResult,
    group_cols: Sequence[str],
    value_col: str = "percentage",
) -> DataFrame:
    """Test responders against non-responders in each group that has values in both arms."""
    return (
        mann_whitney(data, group_cols, RESPONSE_ARMS, value_col)
        .withColumnsRenamed(ARM_COLUMN_ALIASES)
        .filter("u IS NOT NULL")
    )


def compare_populations(
    frequencies: DataFrame, alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """Compare responders with non-responders, returning one row per population sorted by adjusted p-value.

    Accepts any DataFrame with population, response and percentage columns. An optional ``sort_order`` column
    breaks ties. A population with an empty arm is retained with null test results.
    """
    group_cols = [
        name for name in ("sort_order", "population") if name in frequencies.columns
    ]
    return _build_comparison(
        materialize(mann_whitney(frequencies, group_cols, RESPONSE_ARMS, "percentage")),
        group_cols,
        alpha,
    )


def compare_with_box_plots(
    frequencies: DataFrame, alpha: float = DEFAULT_ALPHA
) -> tuple[DataFrame, BoxPlot]:
    """Return the results of :func:`compare_populations` and :func:`compute_response_box_plots` for a cohort.

    The cohort's frequencies are materialized and sorted only once.
    """
    group_cols = ["sort_order", "population"]
    materialized = materialize_with_count(
        frequencies.select(*group_cols, "response", "sample", "percentage")
    )
    test_results = materialize(
        mann_whitney(materialized, group_cols, RESPONSE_ARMS, "percentage", QUARTILES)
    )
    arm_exprs = [
        (literal(arm), *(f"{name}_{arm}" for name in ("n", *QUARTILES)))
        for arm in ("yes", "no")
    ]
    box_stats = test_results.selectExpr(
        *group_cols, stack(arm_exprs, "response", "n", *QUARTILES)
    )
    return _build_comparison(test_results, group_cols, alpha), BoxPlot(
        materialized, [*group_cols, "response"], "percentage", box_stats
    )


def _build_comparison(
    test_results: DataFrame, group_cols: Sequence[str], alpha: float
) -> DataFrame:
    """Adjust p-values and sort the results. There is one test per population, so coalesce to avoid a shuffle."""
    test_results = test_results.coalesce(1).selectExpr(
        *group_cols,
        "n_yes AS n_resp",
        "n_no AS n_nonresp",
        f"{round_half_even('median_yes')} AS median_resp",
        f"{round_half_even('median_no')} AS median_nonresp",
        f"{round_half_even('median_yes - median_no')} AS median_diff",
        "u",
        "p_value",
    )
    adjusted_results = flag_significant(test_results, alpha=alpha, small_families=True)
    return adjusted_results.orderBy(asc_nulls_last("p_adj"), *group_cols).drop(
        "sort_order"
    )


def get_significant_populations(comparison: DataFrame) -> DataFrame:
    """Return the names of the populations that :func:`compare_populations` flagged as significant."""
    return comparison.filter("significant").select("population")


def compute_response_box_plots(frequencies: DataFrame) -> BoxPlot:
    """Compute box plots of each population's percentage by response. Outliers include ``sample`` if present."""
    selected_cols = [
        name
        for name in ("population", "response", "sample", "percentage")
        if name in frequencies.columns
    ]
    return BoxPlot(
        frequencies.filter(HAS_OUTCOME).select(*selected_cols),
        BOX_PLOT_GROUP_COLUMNS,
        "percentage",
    )


def get_all_cohort_shares(tables: TrialTables) -> DataFrame:
    """Return population frequencies for all samples that belong to a cohort and whose response is yes or no."""
    return shares(
        tables, get_enriched_samples(tables, *COHORT_NAME_COLUMNS).filter(HAS_OUTCOME)
    )


def compare_all_cohorts(tables: TrialTables, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """Compare response arms in every cohort. ``p_adj`` is adjusted per cohort and ``p_adj_all`` across cohorts."""
    test_results = mann_whitney(
        get_all_cohort_shares(tables),
        [*COHORT_ID_COLUMNS, "population_id"],
        RESPONSE_ARMS,
        "percentage",
    )
    named_results = tables.with_names(
        test_results.withColumnsRenamed(ARM_COLUMN_ALIASES),
        *COHORT_NAME_COLUMNS,
        "population",
    )
    output_cols = [
        *COHORT_NAME_COLUMNS,
        "population",
        *ARM_COLUMN_ALIASES.values(),
        "u",
        "p_value",
    ]
    globally_adjusted = benjamini_hochberg(
        named_results.select(*output_cols), into="p_adj_all"
    )
    adjusted_results = flag_significant(
        globally_adjusted, COHORT_NAME_COLUMNS, alpha, small_families=True
    )
    return adjusted_results.select(*output_cols, "p_adj", "p_adj_all", "significant")


def compare_within_projects(
    tables: TrialTables, cohort: Cohort = DEFAULT_COHORT, alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """Compare response arms and adjust p-values within each project. Small projects use exact p-values."""
    test_results = compare_arms(
        cohort_shares(tables, cohort), ["project_id", "population"]
    )
    named_results = tables.with_names(test_results, "project").select(
        "project", "population", "n_resp", "n_nonresp", "u", "is_exact", "p_value"
    )
    return flag_significant(named_results, ["project"], alpha, small_families=True)


def compare_at_each_time(
    tables: TrialTables, cohort: Cohort = DEFAULT_COHORT, alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """Compare response arms and adjust p-values per time point. A baseline difference is not a treatment effect."""
    test_results = compare_arms(
        cohort_shares(tables, cohort).filter(f"{TIME} IS NOT NULL"),
        [TIME, "population"],
    )
    return flag_significant(
        test_results.select(TIME, "population", *TEST_COLUMNS),
        [TIME],
        alpha,
        small_families=True,
    )


def compare_ratios(
    tables: TrialTables, cohort: Cohort = DEFAULT_COHORT, alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """Compare response arms on each population pair's count ratio (e.g. CD4 to CD8), using positive counts only."""
    counts = get_sample_counts(
        tables, get_samples_with_outcome(tables, cohort), selective=True
    ).filter("count > 0")
    pairs = build_population_pairs(tables.with_names(counts, "population"), "count")
    test_results = compare_arms(
        pairs.selectExpr("*", "value_a / value_b AS ratio"), ["id_a", "id_b"], "ratio"
    )
    named_results = with_pair_names(tables, test_results).select(
        "population_a", "population_b", *TEST_COLUMNS
    )
    return flag_significant(named_results, alpha=alpha)


def compare_treatments(
    tables: TrialTables, sample_type: str = DEFAULT_COHORT.sample_type
) -> DataFrame:
    """Compare post-baseline population frequencies across treatments within each condition (Kruskal-Wallis)."""
    samples = tables.where_named(
        get_enriched_samples(tables, "treatment"), sample_type=sample_type
    )
    post_baseline_frequencies = shares(tables, samples.filter(f"{TIME} > 0"))
    test_results = kruskal_wallis(
        post_baseline_frequencies,
        ["condition_id", "population_id"],
        "treatment_id",
        "percentage",
    )
    named_results = tables.with_names(
        test_results, "condition", "population"
    ).selectExpr(
        "condition",
        "population",
        "n_arms AS n_treatments",
        "n AS n_samples",
        "h",
        "p_value",
    )
    return benjamini_hochberg(named_results, ["condition"])
