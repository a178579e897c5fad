"""Longitudinal queries on population shares during treatment."""

from pyspark.sql import DataFrame, SparkSession

from cohortspark.plans import longitudinal
from cohortspark.queries.shared_sql import (
    COHORT_PREDICATE,
    QUARTILE_EXPRS,
    SHARES_CTE,
    benjamini_hochberg_sql,
    mean_rank_sql,
    normal_tail_sql,
    mann_whitney_sql,
)
from cohortspark.sources.tables import TrialTables

_CHANGES_CTE = f"""{SHARES_CTE},
visits AS (
    SELECT DISTINCT ON (subject, time_from_treatment_start, population) * FROM shares
    WHERE {COHORT_PREDICATE} ORDER BY sample_id),
changes AS (
    SELECT later.time_from_treatment_start, population, later.response,
        later.percentage - start.percentage AS change
    FROM visits AS later JOIN visits AS start USING (subject, population)
    WHERE later.time_from_treatment_start > 0 AND start.time_from_treatment_start = 0)"""


def trajectory_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the quartiles of each population's share by cohort, response and time point."""
    return longitudinal.compute_trajectories(TrialTables.open(spark, folder))


TRAJECTORY_SUMMARY_SQL = f"""
WITH {SHARES_CTE}
SELECT condition, treatment, sample_type, response, time_from_treatment_start, population,
    count(*) AS n_samples, count(DISTINCT subject) AS n_subjects, {QUARTILE_EXPRS}
FROM shares
WHERE condition || treatment || sample_type IS NOT NULL AND response IN ('yes', 'no')
    AND time_from_treatment_start IS NOT NULL
GROUP BY ALL"""


def change_from_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the change from the subject's baseline for each follow-up share."""
    return longitudinal.compute_changes_from_baseline(TrialTables.open(spark, folder))


CHANGE_FROM_BASELINE_SQL = f"""
WITH {SHARES_CTE}
SELECT sample, subject, population, time_from_treatment_start, percentage,
    arg_min(percentage, sample_id) FILTER (time_from_treatment_start = 0)
        OVER (PARTITION BY subject, sample_type, population) AS baseline_percentage,
    percentage - baseline_percentage AS difference,
    log2(if(percentage > 0 AND baseline_percentage > 0, percentage / baseline_percentage, NULL)) AS log2_fold
FROM shares WHERE subject IS NOT NULL AND sample_type IS NOT NULL
QUALIFY time_from_treatment_start > 0"""


def paired_change_test(spark: SparkSession, folder: str) -> DataFrame:
    """Run a Wilcoxon signed-rank test on follow-up shares paired with each subject's baseline."""
    return longitudinal.compare_with_baseline(TrialTables.open(spark, folder))


PAIRED_CHANGE_TEST_SQL = f"""
WITH {_CHANGES_CTE},
ranked AS (
    SELECT *, {mean_rank_sql("time_from_treatment_start, population", "abs(change)")} AS place,
        count(*) OVER (PARTITION BY time_from_treatment_start, population, abs(change)) AS t
    FROM changes WHERE change != 0),
statistics AS (
    SELECT time_from_treatment_start, population, count(*) AS n_pairs, median(change) AS median_change,
        sum(if(change > 0, place, 0)) AS w_plus,
        abs(w_plus - n_pairs * (n_pairs + 1) / 4)
            / sqrt(n_pairs * (n_pairs + 1) * (2 * n_pairs + 1) / 24 - sum(t * t - 1) / 48) AS z
    FROM ranked GROUP BY time_from_treatment_start, population),
tests AS (SELECT * EXCLUDE (z), {normal_tail_sql("z")} AS p_value FROM statistics)
SELECT * FROM {benjamini_hochberg_sql("tests", "time_from_treatment_start")}"""


def change_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the change from baseline between responders and non-responders."""
    return longitudinal.compare_changes(TrialTables.open(spark, folder))


CHANGE_COMPARISON_SQL = f"""
WITH {_CHANGES_CTE}, {mann_whitney_sql("changes", "time_from_treatment_start, population", "change")}
SELECT * FROM {benjamini_hochberg_sql("two_armed", "time_from_treatment_start")}"""


def subject_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear regression of share on time for each subject, sample type and population."""
    return longitudinal.trends(TrialTables.open(spark, folder))


SUBJECT_TRENDS_SQL = f"""
WITH {SHARES_CTE}
SELECT subject, sample_type, population, count(*) AS n_samples,
    count(DISTINCT time_from_treatment_start) AS n_times,
    regr_slope(percentage, time_from_treatment_start) AS slope,
    regr_intercept(percentage, time_from_treatment_start) AS intercept
FROM shares WHERE subject IS NOT NULL AND sample_type IS NOT NULL AND time_from_treatment_start >= 0
GROUP BY ALL HAVING n_times > 1"""
