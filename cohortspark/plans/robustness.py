"""Robustness checks for differences between responders and non-responders.

Samples are correlated within subjects and within projects. Ignoring either can produce false positives.
"""

from pyspark.sql import DataFrame

from cohortspark.functions.arithmetic import percent_of_total
from cohortspark.functions.sql_text import columns
from cohortspark.operators.false_discovery import DEFAULT_ALPHA, flag_significant
from cohortspark.operators.permutation import DEFAULT_PERMUTATIONS, permutation_test
from cohortspark.operators.rank_tests import (
    heterogeneity_test,
    mann_whitney_leave_one_out,
    van_elteren,
)
from cohortspark.plans.cohorts import (
    DEFAULT_COHORT,
    Cohort,
    get_first_baseline_samples,
    get_samples_with_outcome,
)
from cohortspark.plans.comparisons import (
    ARM_COLUMN_ALIASES,
    RESPONSE_ARMS,
    TEST_COLUMNS,
    compare_arms,
)
from cohortspark.plans.frequencies import cohort_shares, get_counts_with_totals, shares
from cohortspark.sources.tables import TrialTables


def compare_subjects(
    tables: TrialTables, cohort: Cohort = DEFAULT_COHORT, alpha: float = DEFAULT_ALPHA
) -> DataFrame:
    """Compare response arms using one pooled share per subject, excluding subjects with conflicting responses."""
    samples_df = get_samples_with_outcome(tables, cohort)
    consistent_subjects_df = (
        samples_df.groupBy("subject_id")
        .agg(*columns(always="every(response = 'yes')", ever="some(response = 'yes')"))
        .filter("always = ever")
        .selectExpr("subject_id", "IF(always, 'yes', 'no') AS response")
    )
    pooled_share_expr = percent_of_total(
        *(
            f"double(sum(CAST({name} AS decimal(20, 0))))"
            for name in ("count", "total_count")
        )
    )
    pooled_df = (
        get_counts_with_totals(tables, samples_df, selective=True)
        .groupBy("subject_id", "population")
        .agg(*columns(percentage=pooled_share_expr))
        .join(consistent_subjects_df, "subject_id")
    )
    return flag_significant(
        compare_arms(pooled_df, ["population"]).select("population", *TEST_COLUMNS),
        alpha=alpha,
    )


def compare_stratified_by_project(
    tables: TrialTables, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Compare response arms with a stratified van Elteren test to control for confounding by project."""
    shares_df = tables.with_names(cohort_shares(tables, cohort), "project")
    results_df = van_elteren(
        shares_df, ["population"], "project_id", RESPONSE_ARMS, "percentage"
    )
    return results_df.withColumnsRenamed({"n_strata": "n_projects", "n": "n_samples"})


def compare_effects_among_projects(
    tables: TrialTables, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Test each population for effect heterogeneity across projects, which would make pooled results misleading."""
    shares_df = tables.with_names(cohort_shares(tables, cohort), "project")
    results_df = heterogeneity_test(
        shares_df, ["population"], "project_id", RESPONSE_ARMS, "percentage"
    )
    return results_df.withColumnRenamed("n_strata", "n_projects")


def compare_leave_one_project_out(
    tables: TrialTables, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Run the uncorrected comparison excluding each project in turn. Samples from unknown projects are always kept."""
    results_df = mann_whitney_leave_one_out(
        cohort_shares(tables, cohort),
        ["population"],
        "project_id",
        RESPONSE_ARMS,
        "percentage",
    )
    named_results_df = tables.with_names(
        results_df.withColumnsRenamed(ARM_COLUMN_ALIASES), "project"
    )
    return named_results_df.select("project", "population", *TEST_COLUMNS)


def run_permutation_test(
    tables: TrialTables,
    cohort: Cohort = DEFAULT_COHORT,
    n_permutations: int = DEFAULT_PERMUTATIONS,
    seed: int = 0,
) -> DataFrame:
    """Test the difference in mean baseline shares by permuting subjects' responses within each project."""
    baseline_df = shares(
        tables,
        tables.with_names(get_first_baseline_samples(tables, cohort), "project"),
        selective=True,
    )
    results_df = permutation_test(
        baseline_df,
        ["population"],
        "project_id",
        "subject_id",
        RESPONSE_ARMS,
        "percentage",
        shuffles=n_permutations,
        seed=seed,
    )
    return results_df.withColumnRenamed("n", "n_subjects")
