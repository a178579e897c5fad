"""Effect sizes and uncertainty estimates for responders versus non-responders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cohortspark.functions.sql_text import array
from cohortspark.operators.bootstrap import (
    DEFAULT_RESAMPLES,
    median_difference_interval,
)
from cohortspark.operators.roc import (
    approximate_roc_area,
    find_optimal_cutoff,
    roc_area,
)
from cohortspark.operators.shift import hodges_lehmann
from cohortspark.plans.cohorts import (
    COHORT_ID_COLUMNS,
    COHORT_NAME_COLUMNS,
    DEFAULT_COHORT,
    Cohort,
    get_samples_with_outcome,
)
from cohortspark.plans.comparisons import (
    ARM_COLUMN_ALIASES,
    RESPONSE_ARMS,
    get_all_cohort_shares,
)
from cohortspark.plans.frequencies import cohort_shares, shares
from cohortspark.schema import TIME
from cohortspark.sources.tables import TrialTables

SUBGROUPS = {
    "all": "true",
    "male": "sex = 'M'",
    "female": "sex = 'F'",
    "under_65": "age BETWEEN 0 AND 64",
    "65_plus": "age BETWEEN 65 AND 120",
}


def compute_subgroup_effects(
    tables: TrialTables, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Compute each population's ROC AUC for response and its standard error in the overlapping ``SUBGROUPS``."""
    subgroups_expr = array(
        f"IF({predicate}, '{name}', NULL)" for name, predicate in SUBGROUPS.items()
    )
    frequencies = cohort_shares(tables, cohort).selectExpr(
        "*", f"explode({subgroups_expr}) AS subgroup"
    )
    auc_results = roc_area(
        frequencies.filter("subgroup IS NOT NULL"),
        ["subgroup", "population"],
        RESPONSE_ARMS,
        "percentage",
    )
    return auc_results.withColumnsRenamed(ARM_COLUMN_ALIASES)


def estimate_all_cohort_effects(tables: TrialTables) -> DataFrame:
    """Estimate each population's ROC AUC for response in every cohort to within 0.01, as a cheap initial screen."""
    group_cols = [*COHORT_ID_COLUMNS, "population_id"]
    auc_results = approximate_roc_area(
        get_all_cohort_shares(tables), group_cols, RESPONSE_ARMS, "percentage"
    )
    named_results = tables.with_names(
        auc_results.withColumnsRenamed(ARM_COLUMN_ALIASES),
        *COHORT_NAME_COLUMNS,
        "population",
    )
    return named_results.select(
        *COHORT_NAME_COLUMNS, "population", "n_resp", "n_nonresp", "auc"
    )


def find_baseline_cutoffs(
    tables: TrialTables, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Find each population's baseline frequency cutoff that best separates responders from non-responders."""
    baseline_frequencies = shares(
        tables,
        get_samples_with_outcome(tables, cohort).filter(col(TIME) == cohort.baseline),
        selective=True,
    )
    return find_optimal_cutoff(
        baseline_frequencies, ["population"], RESPONSE_ARMS, "percentage"
    ).withColumnsRenamed(ARM_COLUMN_ALIASES)


def estimate_response_shifts(
    tables: TrialTables, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Estimate each population's Hodges-Lehmann shift, the effect size associated with the Mann-Whitney U test.

    The shift is the median of all pairwise differences (responder minus non-responder).
    """
    shifts = hodges_lehmann(
        cohort_shares(tables, cohort), "population", RESPONSE_ARMS, "percentage"
    )
    return shifts.withColumnsRenamed(ARM_COLUMN_ALIASES)


def bootstrap_median_differences(
    tables: TrialTables,
    cohort: Cohort = DEFAULT_COHORT,
    resamples: int = DEFAULT_RESAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Compute the difference in median frequency between arms, with a 95% CI from a cluster bootstrap by subject."""
    frequencies = cohort_shares(tables, cohort)
    intervals = median_difference_interval(
        frequencies,
        ["population"],
        "subject_id",
        RESPONSE_ARMS,
        "percentage",
        resamples=resamples,
        seed=seed,
    )
    return intervals.withColumnRenamed("n_clusters", "n_subjects")
