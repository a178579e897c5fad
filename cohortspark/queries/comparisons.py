"""Hypothesis tests and effect sizes that extend the standard responder comparison."""

from pyspark.sql import DataFrame, SparkSession

from cohortspark.operators.false_discovery import flag_significant
from cohortspark.operators.rank_tests import Arms, mann_whitney
from cohortspark.plans import comparisons, effects, robustness
from cohortspark.queries.shared_sql import (
    COHORT_PREDICATE,
    SHARES_CTE,
    SIGNIFICANT_EXPR,
    benjamini_hochberg_sql,
    chi_square_tail_sql,
    mean_rank_sql,
    normal_tail_sql,
    mann_whitney_sql,
)
from cohortspark.sources.tables import TrialTables


def grouped_rank_test(spark: SparkSession, folder: str) -> DataFrame:
    """Run the Mann-Whitney U test on many small groups, comparing returned and accepted item prices per part."""
    line_items_df = spark.read.parquet(f"{folder}/lineitem.parquet").filter(
        "l_partkey IS NOT NULL"
    )
    results_df = mann_whitney(
        line_items_df,
        ["l_partkey"],
        Arms("l_returnflag", yes="R", no="A"),
        "l_extendedprice",
    )
    return flag_significant(results_df.drop("median_yes", "median_no"))


GROUPED_RANK_TEST_SQL = f"""
WITH items AS (
    SELECT l_partkey, l_extendedprice, CASE l_returnflag WHEN 'R' THEN 'yes' WHEN 'A' THEN 'no' END AS response
    FROM lineitem WHERE l_partkey IS NOT NULL AND NOT isnan(l_extendedprice)),
{mann_whitney_sql("items", "l_partkey", "l_extendedprice")}
SELECT l_partkey, n_resp AS n_yes, n_nonresp AS n_no, u, is_exact, p_value, p_adj, {SIGNIFICANT_EXPR}
FROM {benjamini_hochberg_sql("tests")}"""


def all_cohort_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Compare responders and non-responders in each cohort, adjusting p-values within and across cohorts."""
    return comparisons.compare_all_cohorts(TrialTables.open(spark, folder))


ALL_COHORT_SCREEN_SQL = f"""
WITH {SHARES_CTE},
in_cohorts AS (SELECT * FROM shares WHERE condition || treatment || sample_type IS NOT NULL),
{mann_whitney_sql("in_cohorts", "condition, treatment, sample_type, population")}
SELECT * EXCLUDE (is_exact), {SIGNIFICANT_EXPR}
FROM {benjamini_hochberg_sql(benjamini_hochberg_sql("tests", "condition, treatment, sample_type"), name="p_adj_all")}"""


def project_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare responders and non-responders within each project."""
    return comparisons.compare_within_projects(TrialTables.open(spark, folder))


PROJECT_COMPARISON_SQL = f"""
WITH {SHARES_CTE}, {mann_whitney_sql("cohort_shares", "project, population")},
kept AS (SELECT * EXCLUDE (median_resp, median_nonresp) FROM tests WHERE u IS NOT NULL AND project IS NOT NULL)
SELECT *, {SIGNIFICANT_EXPR} FROM {benjamini_hochberg_sql("kept", "project")}"""


def timepoint_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare responders and non-responders at each time point."""
    return comparisons.compare_at_each_time(TrialTables.open(spark, folder))


TIMEPOINT_COMPARISON_SQL = f"""
WITH {SHARES_CTE}, {mann_whitney_sql("cohort_shares", "time_from_treatment_start, population")}
SELECT *, {SIGNIFICANT_EXPR} FROM {benjamini_hochberg_sql("two_armed", "time_from_treatment_start")}
WHERE time_from_treatment_start IS NOT NULL"""


def ratio_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Compare all pairwise population ratios between responders and non-responders."""
    return comparisons.compare_ratios(TrialTables.open(spark, folder))


RATIO_SCREEN_SQL = f"""
WITH {SHARES_CTE},
positive AS (SELECT * FROM counted WHERE {COHORT_PREDICATE} AND count > 0),
ratios AS (
    SELECT a.population AS population_a, b.population AS population_b, a.response, a.count / b.count AS ratio
    FROM positive AS a JOIN positive AS b ON a.sample_id = b.sample_id AND a.population < b.population),
{mann_whitney_sql("ratios", "population_a, population_b", "ratio")}
SELECT *, {SIGNIFICANT_EXPR} FROM {benjamini_hochberg_sql("two_armed")}"""


def treatment_rank_test(spark: SparkSession, folder: str) -> DataFrame:
    """Run a Kruskal-Wallis test on each population's share across the treatments for a condition."""
    return comparisons.compare_treatments(TrialTables.open(spark, folder))


TREATMENT_RANK_TEST_SQL = f"""
WITH {SHARES_CTE},
ranked AS (
    SELECT condition, population, treatment, {mean_rank_sql("condition, population", "percentage")} AS place
    FROM shares
    WHERE sample_type = 'pbmc' AND time_from_treatment_start > 0 AND condition || treatment IS NOT NULL),
statistics AS (
    SELECT condition, population, count(DISTINCT treatment) AS n_treatments, count(*) AS n_samples,
        if(min(place) = max(place), 0, (n_samples - 1) * var_pop(arm_place) / var_pop(place)) AS h
    FROM (SELECT *, avg(place) OVER (PARTITION BY condition, population, treatment) AS arm_place FROM ranked)
    GROUP BY condition, population HAVING n_treatments > 1),
tests AS (SELECT *, {chi_square_tail_sql("h", "n_treatments - 1")} AS p_value FROM statistics)
SELECT * FROM {benjamini_hochberg_sql("tests", "condition")}"""


def subject_level_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare responders and non-responders after aggregating to one value per subject and population."""
    return robustness.compare_subjects(TrialTables.open(spark, folder))


SUBJECT_LEVEL_COMPARISON_SQL = f"""
WITH {SHARES_CTE},
consistent AS (
    SELECT subject FROM described WHERE {COHORT_PREDICATE} AND response IN ('yes', 'no')
    GROUP BY subject HAVING count(DISTINCT response) = 1),
pooled AS (
    SELECT subject, response, population, (100 * sum(count)::DOUBLE) / nullif(sum(total_count), 0) AS percentage
    FROM counted JOIN consistent USING (subject) WHERE {COHORT_PREDICATE} GROUP BY ALL),
{mann_whitney_sql("pooled", "population")}
SELECT *, {SIGNIFICANT_EXPR} FROM {benjamini_hochberg_sql("two_armed")}"""


def project_stratified_test(spark: SparkSession, folder: str) -> DataFrame:
    """Compare responders and non-responders with a rank test stratified by project (van Elteren test)."""
    return robustness.compare_stratified_by_project(TrialTables.open(spark, folder))


PROJECT_STRATIFIED_TEST_SQL = f"""
WITH {SHARES_CTE}, {mann_whitney_sql("cohort_shares", "project, population")},
pooled AS (
    SELECT population, count(*) AS n_projects, sum(m + n)::BIGINT AS n_samples,
        coalesce(sum((u - m * n / 2) / (m + n + 1)) / nullif(sqrt(
            sum(m * n / 12 * (m + n + 1 - ties / ((m + n) * (m + n - 1))) / pow(m + n + 1, 2))), 0), 0) AS z
    FROM statistics WHERE m > 0 AND project IS NOT NULL GROUP BY population)
SELECT *, {normal_tail_sql("abs(z)")} AS p_value FROM pooled"""


def project_heterogeneity(spark: SparkSession, folder: str) -> DataFrame:
    """Test each population's response effect for heterogeneity across projects."""
    return robustness.compare_effects_among_projects(TrialTables.open(spark, folder))


PROJECT_HETEROGENEITY_SQL = f"""
WITH {SHARES_CTE}, {mann_whitney_sql("cohort_shares", "project, population")},
effects AS (
    SELECT population, u / (m * n) AS area, 12 * m * n / (m + n + 1 - ties / ((m + n) * (m + n - 1))) AS weight,
        sum(weight * area) OVER (PARTITION BY population) / sum(weight) OVER (PARTITION BY population) AS auc
    FROM statistics WHERE m > 0 AND project IS NOT NULL AND ties < (m + n - 1) * (m + n) * (m + n + 1)),
pooled AS (
    SELECT population, count(*) AS n_projects, auc, sum(weight * pow(area - auc, 2)) AS q
    FROM effects GROUP BY population, auc HAVING n_projects > 1)
SELECT *, if(q > n_projects - 1, 1 - (n_projects - 1) / q, 0) AS i_squared,
    {chi_square_tail_sql("q", "n_projects - 1")} AS p_value
FROM pooled"""


def leave_one_project_out(spark: SparkSession, folder: str) -> DataFrame:
    """Compare responders and non-responders, excluding one project at a time."""
    return robustness.compare_leave_one_project_out(TrialTables.open(spark, folder))


LEAVE_ONE_PROJECT_OUT_SQL = f"""
WITH {SHARES_CTE},
omitted AS (SELECT DISTINCT project, population FROM cohort_shares WHERE project IS NOT NULL),
remaining AS (
    SELECT omitted.project, population, response, percentage
    FROM omitted JOIN cohort_shares USING (population)
    WHERE cohort_shares.project IS DISTINCT FROM omitted.project),
{mann_whitney_sql("remaining", "project, population")}
SELECT project, population, coalesce(n_resp, 0) AS n_resp, coalesce(n_nonresp, 0) AS n_nonresp, u, p_value
FROM omitted LEFT JOIN tests USING (project, population)"""


def subject_permutation_test(spark: SparkSession, folder: str) -> DataFrame:
    """Test baseline differences by permuting subjects' response labels within each project."""
    return robustness.run_permutation_test(TrialTables.open(spark, folder))


def subgroup_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each population's ROC AUC for response, overall and by sex and age group."""
    return effects.compute_subgroup_effects(TrialTables.open(spark, folder))


SUBGROUP_EFFECTS_SQL = f"""
WITH {SHARES_CTE},
members AS (
    SELECT population, response, percentage, unnest([
        'all', CASE sex WHEN 'M' THEN 'male' WHEN 'F' THEN 'female' END,
        CASE WHEN age BETWEEN 0 AND 64 THEN 'under_65' WHEN age BETWEEN 65 AND 120 THEN '65_plus' END]) AS subgroup
    FROM cohort_shares),
placed AS (
    SELECT subgroup, population, response,
        ({mean_rank_sql("subgroup, population", "percentage")}
            - {mean_rank_sql("subgroup, population, response", "percentage")})
        / nullif(count(*) OVER (PARTITION BY subgroup, population)
            - count(*) OVER (PARTITION BY subgroup, population, response), 0) AS placement,
        if(response = 'yes', placement, NULL) AS a, if(response = 'no', placement, NULL) AS b
    FROM members WHERE subgroup IS NOT NULL)
SELECT subgroup, population, count(a) AS n_resp, count(b) AS n_nonresp, avg(a) AS auc,
    sqrt(var_samp(a) / count(a) + var_samp(b) / count(b)) AS se
FROM placed WHERE placement IS NOT NULL GROUP BY ALL"""


def response_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Find the baseline share threshold that best separates responders from non-responders, per population."""
    return effects.find_baseline_cutoffs(TrialTables.open(spark, folder))


RESPONSE_CUTOFFS_SQL = f"""
WITH {SHARES_CTE},
candidates AS (
    SELECT population, percentage AS cutoff,
        count(*) FILTER (response = 'yes') OVER whole AS n_resp,
        count(*) FILTER (response = 'no') OVER whole AS n_nonresp,
        count(*) FILTER (response = 'yes') OVER below AS a, count(*) FILTER (response = 'no') OVER below AS b,
        b * n_resp - a * n_nonresp AS gap
    FROM cohort_shares WHERE time_from_treatment_start = 0
    WINDOW whole AS (PARTITION BY population), below AS (PARTITION BY population ORDER BY percentage))
SELECT DISTINCT ON (population) population, n_resp, n_nonresp, cutoff,
    if(gap >= 0, 'above', 'at_or_below') AS direction, if(gap >= 0, n_resp - a, a) / n_resp AS sensitivity,
    if(gap >= 0, b, n_nonresp - b) / n_nonresp AS specificity
FROM candidates WHERE n_resp > 0 AND n_nonresp > 0 ORDER BY abs(gap) DESC, cutoff"""


def approx_rank_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the probability that a responder's share exceeds a non-responder's in each cohort."""
    return effects.estimate_all_cohort_effects(TrialTables.open(spark, folder))


def shift_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the Hodges-Lehmann shift between responders and non-responders, with its confidence interval."""
    return effects.estimate_response_shifts(TrialTables.open(spark, folder))


def bootstrap_median_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the difference in medians, with a bootstrap interval that accounts for repeated measures."""
    return effects.bootstrap_median_differences(TrialTables.open(spark, folder))
