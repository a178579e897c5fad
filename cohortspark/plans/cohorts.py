"""Cohort definitions and sample selection.

Filters are applied to the small tables so that ``cell_counts``, by far the largest table, is joined last and
only once. An unmatched foreign key is treated as null, as are all attributes looked up through it.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cohortspark.operators.deduplicate import first_per_key
from cohortspark.operators.joins import join_many_to_one
from cohortspark.schema import HAS_OUTCOME, TIME
from cohortspark.sources.tables import TrialTables

COHORT_NAME_COLUMNS = ("condition", "treatment", "sample_type")
COHORT_ID_COLUMNS = ("condition_id", "treatment_id", "sample_type_id")


@dataclass(frozen=True)
class Cohort:
    """A set of samples defined by condition, treatment and sample type.

    Names are matched exactly and are lowercased on load. ``baseline`` is the time point treated as the start.
    """

    condition: str = "melanoma"
    treatment: str = "miraclib"
    sample_type: str = "pbmc"
    baseline: int = 0


DEFAULT_COHORT = Cohort()


def get_samples(tables: TrialTables, **name_filters: str) -> DataFrame:
    """Return samples with their code as ``sample``, optionally filtered by ``treatment`` or ``sample_type`` name."""
    return tables.where_named(
        tables["samples"].withColumnRenamed("sample_code", "sample"), **name_filters
    )


def get_subjects(tables: TrialTables, **name_filters: str) -> DataFrame:
    """Return subjects with their code as ``subject``, optionally filtered by ``condition`` or ``project`` name."""
    return tables.where_named(
        tables["subjects"].withColumnRenamed("subject_code", "subject"), **name_filters
    )


def join_subjects(
    samples: DataFrame, subjects: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join samples to subjects, allowing for skew: one control donor can account for a large fraction of samples."""
    return join_many_to_one(
        samples, subjects, ["subject_id"], how, spread_by="sample_id"
    )


def get_enriched_samples(tables: TrialTables, *categories: str) -> DataFrame:
    """Join samples to their subjects and the lookup names for ``categories``, dropping unmatched rows."""
    return tables.with_names(
        join_subjects(get_samples(tables), get_subjects(tables)), *categories
    )


def get_cohort_samples(tables: TrialTables, cohort: Cohort) -> DataFrame:
    """Return a cohort's samples joined to their subjects, across all time points and responses."""
    samples = get_samples(
        tables, treatment=cohort.treatment, sample_type=cohort.sample_type
    )
    return join_subjects(samples, get_subjects(tables, condition=cohort.condition))


def get_samples_with_outcome(tables: TrialTables, cohort: Cohort) -> DataFrame:
    """Return a cohort's samples whose response is yes or no, across all time points."""
    return get_cohort_samples(tables, cohort).filter(HAS_OUTCOME)


def get_first_baseline_samples(tables: TrialTables, cohort: Cohort) -> DataFrame:
    """Return each cohort subject's earliest-loaded baseline sample whose response is yes or no."""
    samples = get_samples(
        tables, treatment=cohort.treatment, sample_type=cohort.sample_type
    )
    baseline_samples = samples.filter(col(TIME) == cohort.baseline).filter(HAS_OUTCOME)
    first_samples = first_per_key(
        baseline_samples.select("subject_id", "sample_id", "response"),
        ["subject_id"],
        "sample_id",
    )
    return first_samples.join(
        get_subjects(tables, condition=cohort.condition), "subject_id"
    )
