"""Quality control checks for laboratory measurements."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, struct

from cohortspark.functions.distributions import Z_95
from cohortspark.functions.sql_text import columns, literal
from cohortspark.operators.joins import join_many_to_one
from cohortspark.operators.ordered import with_trailing_aggregates
from cohortspark.plans.cohorts import get_enriched_samples, get_samples, get_subjects
from cohortspark.plans.frequencies import (
    get_complete_core_counts,
    shares,
    summarise_shares,
)
from cohortspark.schema import CORE_POPULATIONS, TIME
from cohortspark.scratch import materialize
from cohortspark.sources.tables import TrialTables

_VISIT_KEY = ["subject_id", TIME]


def compute_panel_coverage(tables: TrialTables) -> DataFrame:
    """Count the samples with a measurement, and those with a zero count, for every project and population."""
    samples = get_enriched_samples(tables).select("sample_id", "project_id")
    measured = (
        tables["cell_counts"]
        .join(samples, "sample_id")
        .groupBy("project_id", "population_id")
        .agg(*columns(n_measured="count(*)", n_zero="count_if(count = 0)"))
    )
    panel = (
        tables.names("population")
        .agg(collect_list(struct("population_id", "population")))
        .scalar()
    )
    project_sizes = tables.with_names(
        samples.groupBy("project_id").agg(*columns(n_samples="count(*)")), "project"
    )
    return (
        project_sizes.withColumn("panel", panel)
        .selectExpr("project_id", "project", "n_samples", "inline(panel)")
        .join(measured, ["project_id", "population_id"], "left")
        .fillna(0, ["n_measured", "n_zero"])
        .selectExpr(
            "project",
            "population",
            "n_samples",
            "n_measured",
            "n_zero",
            "n_measured / n_samples AS completeness",
        )
    )


def find_duplicate_count_profiles(tables: TrialTables) -> DataFrame:
    """Find samples whose five positive core counts match another sample's, which suggests copied results."""
    core_counts = get_complete_core_counts(tables, get_samples(tables))
    samples = materialize(
        core_counts.select("sample_id", "sample", "subject_id", *CORE_POPULATIONS)
    )
    duplicate_groups = (
        samples.groupBy(*CORE_POPULATIONS)
        .agg(
            *columns(
                first_id="min(sample_id)",
                n_samples="count(*)",
                n_subjects="count(DISTINCT subject_id)",
            )
        )
        .filter("n_samples > 1")
        .join(
            samples.selectExpr("sample_id AS first_id", "sample AS first_sample"),
            "first_id",
        )
    )
    duplicates = join_many_to_one(
        samples, materialize(duplicate_groups), CORE_POPULATIONS, spread_by="sample_id"
    )
    return duplicates.select("sample", "first_sample", "n_samples", "n_subjects")


def build_control_chart(
    tables: TrialTables, window_size: int = 20, sigmas: float = 3.0
) -> DataFrame:
    """Compare each percentage with the ``window_size`` loaded before it, per subject, sample type and population.

    Few subjects have more than ``window_size`` samples of one type, so they are selected before any counts are read.
    """
    series_keys = ["subject_id", "sample_type_id"]
    samples = get_samples(tables)
    eligible = (
        samples.groupBy(*series_keys)
        .count()
        .filter(f"count > {window_size:d}")
        .drop("count")
    )
    eligible = tables.with_names(
        eligible.join(get_subjects(tables), "subject_id"), "sample_type"
    )
    eligible = materialize(eligible.select(*series_keys, "subject", "sample_type"))
    output_cols = ["subject", "sample_type", "population", "sample", "percentage"]
    frequencies = shares(
        tables,
        join_many_to_one(samples, eligible, series_keys, spread_by="sample_id"),
        selective=True,
    )
    rolling_stats = with_trailing_aggregates(
        frequencies.select(*output_cols, "sample_id"),
        ["population", "subject", "sample_type"],
        ["sample_id"],
        window_size,
        mean_before="avg(percentage)",
        sd_before="stddev_samp(percentage)",
    )
    # The tolerance prevents floating-point error from triggering false alarms on a constant series.
    is_out_of_control = (
        f"abs(percentage - mean_before) > {float(sigmas)}D * sd_before + 1e-6"
    )
    return rolling_stats.selectExpr(
        *output_cols,
        "mean_before",
        "sd_before",
        f"{is_out_of_control} AS out_of_control",
    )


def agreement_of_sample_types(
    tables: TrialTables, first: str = "pbmc", second: str = "wb"
) -> DataFrame:
    """Compute Bland-Altman bias and limits of agreement (``second`` minus ``first``) over visits with both types."""
    samples = tables.with_names(
        tables["samples"].filter(f"{TIME} IS NOT NULL"), "sample_type"
    )
    mean_exprs = [
        f"avg(IF(sample_type = {literal(name)}, percentage, NULL))"
        for name in (second, first)
    ]

    def compute_differences(df: DataFrame) -> DataFrame:
        return df.groupBy(*_VISIT_KEY, "population").agg(
            *columns(difference=" - ".join(mean_exprs))
        )

    return (
        summarise_shares(
            tables,
            samples.filter(col("sample_type").isin(first, second)),
            _VISIT_KEY,
            compute_differences,
        )
        .filter("difference IS NOT NULL")
        .groupBy("population")
        .agg(
            *columns(
                n_pairs="count(*)", bias="avg(difference)", sd="stddev_samp(difference)"
            )
        )
        .selectExpr(
            "*",
            f"bias - {Z_95}D * sd AS limit_low",
            f"bias + {Z_95}D * sd AS limit_high",
        )
    )


def precision_of_replicates(tables: TrialTables) -> DataFrame:
    """Estimate the precision of each population's percentage per sample type, using same-visit replicates.

    ``sd`` is the pooled within-visit standard deviation. Two replicates differ by less than ``repeatability``
    in 95% of cases, so a smaller change between a subject's visits is within measurement noise.
    """

    def compute_variances(df: DataFrame) -> DataFrame:
        replicates = df.groupBy(*_VISIT_KEY, "sample_type_id", "population")
        return replicates.agg(
            *columns(n="count(*)", variance="var_samp(percentage)")
        ).filter("n > 1")

    pooled = (
        summarise_shares(
            tables,
            tables["samples"].filter(f"{TIME} IS NOT NULL"),
            _VISIT_KEY,
            compute_variances,
        )
        .groupBy("sample_type_id", "population")
        .agg(
            *columns(
                n_visits="count(*)",
                n_samples="sum(n)",
                sd="sqrt(sum((n - 1) * variance) / sum(n - 1))",
            )
        )
    )
    return tables.with_names(pooled, "sample_type").selectExpr(
        "sample_type",
        "population",
        "n_visits",
        "n_samples",
        "sd",
        f"{Z_95}D * sqrt(2) * sd AS repeatability",
    )
