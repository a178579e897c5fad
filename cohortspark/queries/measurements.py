"""Measurement quality and distribution queries."""

from pyspark.sql import DataFrame, SparkSession

from cohortspark.plans import distributions, laboratory
from cohortspark.queries.shared_sql import (
    CORE_COUNTS_CTE,
    SHARES_CTE,
    expand_template,
    mean_rank_sql,
)
from cohortspark.sources.tables import TrialTables


def panel_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute measurement completeness per project and population."""
    return laboratory.compute_panel_coverage(TrialTables.open(spark, folder))


PANEL_COMPLETENESS_SQL = f"""
WITH {SHARES_CTE},
sizes AS (SELECT project, count(*) AS n_samples FROM described WHERE project IS NOT NULL GROUP BY ALL),
grid AS (SELECT *, unnest((SELECT list(population_name) FROM cell_populations)) AS population FROM sizes)
SELECT project, population, n_samples, count(count) AS n_measured, count(*) FILTER (count = 0) AS n_zero,
    n_measured / n_samples AS completeness
FROM grid LEFT JOIN counted USING (project, population) GROUP BY project, population, n_samples"""


def copied_count_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Find distinct samples with identical core counts."""
    return laboratory.find_duplicate_count_profiles(TrialTables.open(spark, folder))


COPIED_COUNT_PROFILES_SQL = f"""
WITH {CORE_COUNTS_CTE}
SELECT sample_code AS sample, arg_min(sample_code, sample_id) OVER copies AS first_sample,
    count(*) OVER copies AS n_samples, count(DISTINCT subject_id) OVER copies AS n_subjects
FROM core_counts JOIN samples USING (sample_id) WHERE {expand_template("$ > 0", separator=" AND ")}
WINDOW copies AS (PARTITION BY {expand_template("$")}) QUALIFY n_samples > 1"""


def repeat_measure_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Build a control chart for frequently sampled subjects, comparing each share with the previous 20."""
    return laboratory.build_control_chart(TrialTables.open(spark, folder))


REPEAT_MEASURE_DRIFT_SQL = f"""
WITH {SHARES_CTE}
SELECT subject, sample_type, population, sample, percentage, avg(percentage) OVER history AS mean_before,
    stddev_samp(percentage) OVER history AS sd_before,
    abs(percentage - mean_before) > 3 * sd_before + 1e-6 AS out_of_control
FROM shares WHERE subject IS NOT NULL AND sample_type IS NOT NULL
WINDOW history AS (
    PARTITION BY subject, sample_type, population ORDER BY sample_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER history = 20"""


def sample_type_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Bland-Altman agreement between PBMC and whole-blood samples from the same visit."""
    return laboratory.agreement_of_sample_types(TrialTables.open(spark, folder))


SAMPLE_TYPE_AGREEMENT_SQL = f"""
WITH {SHARES_CTE},
visits AS (
    SELECT subject_id, time_from_treatment_start, population, sample_type, avg(percentage) AS mean
    FROM shares GROUP BY ALL)
SELECT population, count(*) AS n_pairs, avg(b.mean - a.mean) AS bias, stddev_samp(b.mean - a.mean) AS sd,
    bias - 1.96 * sd AS limit_low, bias + 1.96 * sd AS limit_high
FROM visits AS a JOIN visits AS b USING (subject_id, time_from_treatment_start, population)
WHERE a.sample_type = 'pbmc' AND b.sample_type = 'wb' GROUP BY population"""


def replicate_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the repeatability of shares across replicates of the same visit and sample type."""
    return laboratory.precision_of_replicates(TrialTables.open(spark, folder))


REPLICATE_PRECISION_SQL = f"""
WITH {SHARES_CTE},
replicates AS (
    SELECT *, percentage - avg(percentage) OVER visit AS deviation FROM shares
    WHERE sample_type IS NOT NULL AND time_from_treatment_start IS NOT NULL
    WINDOW visit AS (PARTITION BY subject_id, time_from_treatment_start, sample_type, population)
    QUALIFY count(*) OVER visit > 1)
SELECT sample_type, population, count(DISTINCT (subject_id, time_from_treatment_start)) AS n_visits,
    count(*) AS n_samples, sqrt(sum(deviation * deviation) / (n_samples - n_visits)) AS sd,
    1.96 * sqrt(2) * sd AS repeatability
FROM replicates GROUP BY sample_type, population"""


def approx_share_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of each population's share, per condition and overall."""
    return distributions.compute_approx_quantiles(TrialTables.open(spark, folder))


def healthy_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute percentile ranks of patient shares against healthy subjects and flag out-of-range values."""
    return distributions.compute_healthy_percentiles(TrialTables.open(spark, folder))


HEALTHY_PERCENTILES_SQL = f"""
WITH {SHARES_CTE},
norms AS (
    SELECT DISTINCT ON (subject, sample_type, population) * FROM shares
    WHERE condition = 'healthy' ORDER BY sample_id),
steps AS (
    SELECT sample_type, population, percentage AS norm, count(*) AS n_equal,
        sum(count(*)) OVER (PARTITION BY sample_type, population ORDER BY percentage) AS n_up_to
    FROM norms GROUP BY sample_type, population, percentage),
sizes AS (SELECT sample_type, population, count(*) AS n_reference FROM norms GROUP BY ALL),
patients AS (SELECT * FROM shares JOIN sizes USING (sample_type, population) WHERE condition != 'healthy')
SELECT sample, p.population, percentage, n_reference,
    100 * coalesce(n_up_to - if(norm = percentage, n_equal / 2, 0), 0) / n_reference AS healthy_percentile,
    healthy_percentile < 2.5 OR healthy_percentile > 97.5 AS out_of_range
FROM patients AS p
ASOF LEFT JOIN steps AS s ON p.sample_type = s.sample_type AND p.population = s.population AND percentage >= norm"""


def project_centering(spark: SparkSession, folder: str) -> DataFrame:
    """Median-centre shares by project to remove batch effects before pooling."""
    return distributions.median_centre_by_project(TrialTables.open(spark, folder))


PROJECT_CENTERING_SQL = f"""
WITH {SHARES_CTE}
SELECT sample, population, percentage,
    median(percentage) OVER (PARTITION BY project, sample_type, population) AS project_median,
    median(percentage) OVER (PARTITION BY sample_type, population) AS overall_median,
    percentage - project_median + overall_median AS adjusted
FROM shares WHERE project IS NOT NULL AND sample_type IS NOT NULL"""


def population_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise Spearman correlations of population shares within each response group."""
    return distributions.correlate_populations(TrialTables.open(spark, folder))


POPULATION_CORRELATION_SQL = f"""
WITH {SHARES_CTE},
ranked AS (
    SELECT a.response, a.population AS population_a, b.population AS population_b,
        {mean_rank_sql("a.response, a.population, b.population", "a.percentage")} AS x,
        {mean_rank_sql("a.response, a.population, b.population", "b.percentage")} AS y
    FROM cohort_shares AS a JOIN cohort_shares AS b ON a.sample_id = b.sample_id AND a.population < b.population)
SELECT response, population_a, population_b, count(*) AS n,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS rho
FROM ranked GROUP BY ALL HAVING n >= 3"""
