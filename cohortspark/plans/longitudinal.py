"""Longitudinal analyses of population percentages.

Time 0 is the start of treatment. When samples at the same time point are deduplicated, the first loaded is kept.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortspark.functions.sql_text import columns
from cohortspark.operators.deduplicate import first_per_key
from cohortspark.operators.false_discovery import benjamini_hochberg
from cohortspark.operators.joins import join_many_to_one
from cohortspark.operators.quantiles import QUARTILES, exact_quantiles
from cohortspark.operators.rank_tests import wilcoxon_signed_rank
from cohortspark.plans.cohorts import (
    COHORT_ID_COLUMNS,
    COHORT_NAME_COLUMNS,
    DEFAULT_COHORT,
    Cohort,
    get_cohort_samples,
    get_enriched_samples,
)
from cohortspark.plans.comparisons import TEST_COLUMNS, compare_arms
from cohortspark.plans.frequencies import shares, summarise_shares
from cohortspark.schema import HAS_OUTCOME, TIME
from cohortspark.scratch import materialize, materialize_with_count
from cohortspark.sources.tables import TrialTables


def compute_trajectories(tables: TrialTables) -> DataFrame:
    """Compute the quartiles of each population's percentage per cohort, response and time point."""
    samples = get_enriched_samples(tables).filter(
        f"{HAS_OUTCOME} AND {TIME} IS NOT NULL"
    )
    group_keys = [*COHORT_ID_COLUMNS, "response", TIME, "population_id"]
    frequencies = materialize_with_count(
        shares(tables, samples).select(*group_keys, "subject_id", "percentage")
    )
    subject_counts = frequencies.rows.groupBy(*group_keys).agg(
        *columns(n_subjects="count(DISTINCT subject_id)")
    )
    summary = exact_quantiles(frequencies, group_keys, "percentage", QUARTILES).join(
        subject_counts, group_keys
    )
    return tables.with_names(summary, *COHORT_NAME_COLUMNS, "population").selectExpr(
        *COHORT_NAME_COLUMNS,
        "response",
        TIME,
        "population",
        "n AS n_samples",
        "n_subjects",
        *QUARTILES,
    )


def _with_baseline_difference(
    df: DataFrame, series_keys: Sequence[str], baseline: int
) -> DataFrame:
    """Return the rows after ``baseline``, adding their series' ``baseline_percentage`` and the ``difference``."""
    df = materialize(df)
    baselines = (
        df.filter(f"{TIME} = {baseline:d}")
        .groupBy(*series_keys)
        .agg(*columns(baseline_percentage="min_by(percentage, sample_id)"))
    )
    follow_ups = join_many_to_one(
        df.filter(f"{TIME} > {baseline:d}"),
        baselines,
        series_keys,
        "left",
        spread_by="sample_id",
    )
    return follow_ups.selectExpr("*", "percentage - baseline_percentage AS difference")


def compute_changes_from_baseline(tables: TrialTables, baseline: int = 0) -> DataFrame:
    """Compute each follow-up's change from the subject's baseline in the same sample type, or null if there is none."""
    series_keys = ["subject_id", "sample_type_id", "population"]
    samples = get_enriched_samples(tables, "sample_type").filter(
        f"{TIME} >= {baseline:d}"
    )
    frequencies = shares(tables, samples).select(
        *series_keys, "sample_id", "sample", "subject", TIME, "percentage"
    )
    return _with_baseline_difference(frequencies, series_keys, baseline).selectExpr(
        "sample",
        "subject",
        "population",
        TIME,
        "percentage",
        "baseline_percentage",
        "difference",
        "IF(percentage > 0 AND baseline_percentage > 0, log2(percentage / baseline_percentage), NULL) AS log2_fold",
    )


def _compute_visit_changes(tables: TrialTables, cohort: Cohort) -> DataFrame:
    """Compute one ``difference`` from baseline per subject, follow-up time and population in the cohort."""
    series_keys = ["subject_id", "population"]
    frequencies = shares(
        tables,
        get_cohort_samples(tables, cohort).filter(f"{TIME} >= {cohort.baseline:d}"),
        selective=True,
    )
    visits = frequencies.select(
        *series_keys, TIME, "sample_id", "response", "percentage"
    )
    return _with_baseline_difference(
        first_per_key(visits, [*series_keys, TIME], "sample_id"),
        series_keys,
        cohort.baseline,
    )


def compare_with_baseline(
    tables: TrialTables, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Test for a change from baseline at each follow-up time (Wilcoxon signed-rank, paired by subject)."""
    results = wilcoxon_signed_rank(
        _compute_visit_changes(tables, cohort), [TIME, "population"], "difference"
    )
    return benjamini_hochberg(
        results.withColumnsRenamed({"n": "n_pairs", "median": "median_change"}), [TIME]
    )


def compare_changes(tables: TrialTables, cohort: Cohort = DEFAULT_COHORT) -> DataFrame:
    """Test whether responders and non-responders differ in their change from baseline at each follow-up time."""
    results = compare_arms(
        _compute_visit_changes(tables, cohort), [TIME, "population"], "difference"
    )
    return benjamini_hochberg(results.select(TIME, "population", *TEST_COLUMNS), [TIME])


def trends(tables: TrialTables) -> DataFrame:
    """Fit a least-squares regression of percentage on time (from time 0) per subject, sample type and population."""
    agg_exprs = {
        "n_samples": "count(*)",
        "n_times": f"count(DISTINCT {TIME})",
        "slope": f"regr_slope(percentage, {TIME})",
        "intercept": f"regr_intercept(percentage, {TIME})",
    }

    def fit_trends(df: DataFrame) -> DataFrame:
        fits = (
            df.groupBy("subject_id", "sample_type_id", "population")
            .agg(*columns(**agg_exprs))
            .filter("n_times > 1")
        )
        enriched = tables.with_names(
            fits.join(tables["subjects"], "subject_id"), "sample_type"
        )
        return enriched.selectExpr(
            "subject_code AS subject", "sample_type", "population", *agg_exprs
        )

    return summarise_shares(
        tables, tables["samples"].filter(f"{TIME} >= 0"), ["subject_id"], fit_trends
    )
