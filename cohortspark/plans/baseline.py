"""Cohort composition at baseline and mean raw cell counts by stratum."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cohortspark.functions.arithmetic import rounded_quotient
from cohortspark.functions.sql_text import columns, stack
from cohortspark.plans.cohorts import (
    COHORT_ID_COLUMNS,
    COHORT_NAME_COLUMNS,
    DEFAULT_COHORT,
    Cohort,
    get_cohort_samples,
    get_enriched_samples,
    get_samples,
    get_subjects,
    join_subjects,
)
from cohortspark.schema import TIME
from cohortspark.sources.tables import TrialTables

_COUNT_AND_SUM = {"n": "count(*)", "summed": "sum(CAST(count AS decimal(20, 0)))"}
_MEAN_COUNT = rounded_quotient("summed", "n")


@dataclass(frozen=True)
class Stratum:
    """Filter criteria for one population's cell counts across all treatments, sample types and projects."""

    population: str = "b_cell"
    condition: str = "melanoma"
    sex: str = "M"
    response: str = "yes"
    time: int = 0


DEFAULT_STRATUM = Stratum()


def get_baseline_samples(
    tables: TrialTables, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Return a cohort's baseline samples regardless of response, sorted by project, subject and sample."""
    return get_unordered_baseline_samples(tables, cohort).orderBy(
        "project", "subject", "sample"
    )


def get_unordered_baseline_samples(
    tables: TrialTables, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Return the rows of :func:`get_baseline_samples` without the sort, which counting does not need."""
    samples = get_cohort_samples(tables, cohort).filter(col(TIME) == cohort.baseline)
    return tables.with_names(samples, "project").select(
        "sample", "subject", "project", "response", "sex"
    )


def count_samples(baseline_samples: DataFrame, *group_cols: str) -> DataFrame:
    """Count baseline samples as ``n_samples``, either overall or grouped and sorted by ``group_cols``."""
    counts = baseline_samples.groupBy(*group_cols).agg(*columns(n_samples="count(*)"))
    return counts.orderBy(*group_cols) if group_cols else counts


def count_subjects(baseline_samples: DataFrame, group_col: str) -> DataFrame:
    """Count distinct subjects by ``group_col``, sorted nulls first. A subject can count under multiple responses."""
    return (
        baseline_samples.groupBy(group_col)
        .agg(*columns(n_subjects="count(DISTINCT subject)"))
        .orderBy(group_col)
    )


def compute_breakdowns(baseline_samples: DataFrame) -> dict[str, DataFrame]:
    """Return the three standard breakdowns of :func:`get_baseline_samples`, keyed by name."""
    return {
        "samples_per_project": count_samples(baseline_samples, "project"),
        "subjects_by_response": count_subjects(baseline_samples, "response"),
        "subjects_by_sex": count_subjects(baseline_samples, "sex"),
    }


def compute_all_cohort_breakdowns(tables: TrialTables, baseline: int = 0) -> DataFrame:
    """Count baseline samples and distinct subjects for every cohort, overall and by project, response and sex."""
    samples = get_enriched_samples(tables, "project").filter(col(TIME) == baseline)
    breakdown_exprs = [(f"'{name}'", name) for name in ("project", "response", "sex")]
    unpivot_expr = stack([("'all'", "'all'"), *breakdown_exprs], "breakdown", "label")
    counts = (
        samples.selectExpr(*COHORT_ID_COLUMNS, "subject_id", unpivot_expr)
        .groupBy(*COHORT_ID_COLUMNS, "breakdown", "label")
        .agg(*columns(n_samples="count(*)", n_subjects="count(DISTINCT subject_id)"))
    )
    return tables.with_names(counts, *COHORT_NAME_COLUMNS).select(
        *COHORT_NAME_COLUMNS, "breakdown", "label", "n_samples", "n_subjects"
    )


def compute_mean_count(
    tables: TrialTables, stratum: Stratum = DEFAULT_STRATUM
) -> DataFrame:
    """Return one row with the stratum's ``avg_count``, rounded to two decimals, or null if it has no counts."""
    samples = get_samples(tables).filter(
        (col("response") == stratum.response) & (col(TIME) == stratum.time)
    )
    subjects = get_subjects(tables, condition=stratum.condition).filter(
        col("sex") == stratum.sex
    )
    counts = tables.where_named(tables["cell_counts"], population=stratum.population)
    stratum_counts = counts.join(
        join_subjects(samples, subjects), "sample_id", "left_semi"
    )
    return stratum_counts.agg(*columns(**_COUNT_AND_SUM)).selectExpr(
        f"{_MEAN_COUNT} AS avg_count"
    )


def compute_mean_counts_by_stratum(tables: TrialTables) -> DataFrame:
    """Return the row count and mean cell count by condition, sex, response, time and population."""
    stratum_totals = (
        tables["cell_counts"]
        .join(get_enriched_samples(tables), "sample_id")
        .groupBy("condition_id", "sex", "response", TIME, "population_id")
        .agg(*columns(**_COUNT_AND_SUM))
    )
    return tables.with_names(stratum_totals, "condition", "population").selectExpr(
        "condition",
        "sex",
        "response",
        TIME,
        "population",
        "n",
        f"{_MEAN_COUNT} AS avg_count",
    )
