"""Population frequency distributions: approximate quantiles, reference ranges, median centring and correlations."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cohortspark.functions.sql_text import columns, double_array
from cohortspark.operators.correlation import spearman
from cohortspark.operators.joins import join_many_to_one
from cohortspark.operators.ordered import SortedGroups
from cohortspark.operators.quantiles import exact_quantiles
from cohortspark.plans.cohorts import DEFAULT_COHORT, Cohort, get_enriched_samples
from cohortspark.plans.frequencies import cohort_shares, shares, with_pair_names
from cohortspark.scratch import materialize, materialize_with_count
from cohortspark.session import run_concurrently
from cohortspark.sources.tables import TrialTables

APPROX_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
HEALTHY_PERCENTILE_RANGE = (2.5, 97.5)


def compute_approx_quantiles(tables: TrialTables, sketch_size: int = 1000) -> DataFrame:
    """Compute approximate quantiles of each population's frequency, per condition and overall (null condition).

    Each condition is aggregated into KLL sketches (Karnin, Lang and Liberty, 2016), which are merged for the
    overall rows. At the default sketch size, the normalized rank error is below 0.3% with 99% confidence.
    """
    frequencies = shares(tables, get_enriched_samples(tables))
    sketches = frequencies.groupBy("condition_id", "population").agg(
        *columns(
            n="count(*)", sketch=f"kll_sketch_agg_double(percentage, {sketch_size:d})"
        )
    )
    merged_sketch = f"kll_merge_agg_double(sketch, {sketch_size:d})"
    probabilities = double_array(APPROX_QUANTILES.values())
    quantiles = (
        tables.with_names(sketches, "condition")
        .groupingSets(
            [["condition", "population"], ["population"]], "condition", "population"
        )
        .agg(
            *columns(
                n="sum(n)",
                points=f"kll_sketch_get_quantile_double({merged_sketch}, {probabilities})",
            )
        )
    )
    quantile_exprs = (
        f"points[{idx}] AS {name}" for idx, name in enumerate(APPROX_QUANTILES)
    )
    return quantiles.selectExpr("condition", "population", "n", *quantile_exprs)


def compute_healthy_percentiles(
    tables: TrialTables, healthy_condition: str = "healthy"
) -> DataFrame:
    """Compute the percentile rank of each patient frequency among healthy subjects for the same sample type.

    Healthy measurements are deduplicated so that each subject counts once. To avoid a range join, patient and
    healthy rows are sorted together and only the healthy rows contribute to the running count.
    """
    group_cols = ["sample_type_id", "population"]
    samples = get_enriched_samples(tables, "condition", "sample_type")
    is_healthy = col("condition") == healthy_condition
    patient_frequencies = shares(tables, samples.filter(~is_healthy)).select(
        *group_cols, "percentage", "sample"
    )
    reference_frequencies = (
        shares(tables, samples.filter(is_healthy))
        .groupBy(*group_cols, "subject_id")
        .agg(*columns(percentage="min_by(percentage, sample_id)"))
        .drop("subject_id")
    )
    sorted_frequencies = SortedGroups.of(
        patient_frequencies.unionByName(
            reference_frequencies, allowMissingColumns=True
        ),
        group_cols,
        ["percentage"],
    )
    running_counts = sorted_frequencies.running(
        "sum", norms="int(sample IS NULL)"
    ).frame()
    percentile_expr = "100 * (norms_so_far - norms_tied / 2) / norms_overall"
    low, high = HEALTHY_PERCENTILE_RANGE
    return running_counts.filter("sample IS NOT NULL AND norms_overall > 0").selectExpr(
        "sample",
        "population",
        "percentage",
        "norms_overall AS n_reference",
        f"{percentile_expr} AS healthy_percentile",
        f"{percentile_expr} NOT BETWEEN {low} AND {high} AS out_of_range",
    )


def median_centre_by_project(tables: TrialTables) -> DataFrame:
    """Shift each project's frequencies so its median matches the overall median, per sample type and population."""
    group_cols = ["sample_type_id", "population"]
    median_groupings = {
        "project_median": ["project_id", *group_cols],
        "overall_median": group_cols,
    }
    frequencies = shares(tables, get_enriched_samples(tables, "project", "sample_type"))
    materialized = materialize_with_count(
        frequencies.select("sample", "project_id", *group_cols, "percentage")
    )

    def compute_medians(median_col: str) -> DataFrame:
        return materialize(
            exact_quantiles(
                materialized,
                median_groupings[median_col],
                "percentage",
                {median_col: 0.5},
            ).drop("n")
        )

    with_medians = materialized.rows
    for median_col, medians in zip(
        median_groupings,
        run_concurrently(
            tables.spark,
            [partial(compute_medians, median_col) for median_col in median_groupings],
        ),
    ):
        with_medians = join_many_to_one(
            with_medians, medians, median_groupings[median_col], spread_by="sample"
        )
    return with_medians.selectExpr(
        "sample",
        "population",
        "percentage",
        *median_groupings,
        "percentage - project_median + overall_median AS adjusted",
    )


def correlate_populations(
    tables: TrialTables, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Compute the Spearman correlation of frequencies for each population pair, by response.

    Pairs with fewer than three samples in common are excluded.
    """
    correlations = spearman(
        cohort_shares(tables, cohort),
        ["response"],
        "sample_id",
        "population_id",
        "percentage",
    )
    named_correlations = with_pair_names(
        tables,
        correlations.filter("n >= 3").withColumnsRenamed({"a": "id_a", "b": "id_b"}),
    )
    pair_cols_sql = "population_a, population_b"
    sorted_pair_cols = columns(
        population_a=f"least({pair_cols_sql})",
        population_b=f"greatest({pair_cols_sql})",
    )
    return named_correlations.select("response", *sorted_pair_cols, "n", "rho")
