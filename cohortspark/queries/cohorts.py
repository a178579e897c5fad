"""Cohort summary queries: sizes, attrition, response rates, covariate balance, matching and retention."""

from pyspark.sql import DataFrame, SparkSession

from cohortspark.plans import baseline, enrolment
from cohortspark.queries.shared_sql import (
    ENRICHED_SAMPLES_CTE,
    COHORT_PREDICATE,
    SHARES_CTE,
    rounded_quotient_sql,
)
from cohortspark.sources.tables import TrialTables


def baseline_breakdown_all_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Count baseline samples and subjects per cohort, overall and by project, response and sex."""
    return baseline.compute_all_cohort_breakdowns(TrialTables.open(spark, folder))


BASELINE_BREAKDOWN_ALL_COHORTS_SQL = f"""
WITH {ENRICHED_SAMPLES_CTE},
labelled AS (
    SELECT condition, treatment, sample_type, subject,
        unnest(['all', 'project', 'response', 'sex']) AS breakdown, unnest(['all', project, response, sex]) AS label
    FROM described
    WHERE time_from_treatment_start = 0 AND project || condition || treatment || sample_type IS NOT NULL)
SELECT * EXCLUDE (subject), count(*) AS n_samples, count(DISTINCT subject) AS n_subjects
FROM labelled GROUP BY ALL"""


def stratum_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each population's mean raw count by condition, sex, response and time point."""
    return baseline.compute_mean_counts_by_stratum(TrialTables.open(spark, folder))


STRATUM_MEANS_SQL = f"""
WITH {SHARES_CTE}
SELECT condition, sex, response, time_from_treatment_start, population, count(*) AS n,
    {rounded_quotient_sql("sum(count)", "count(*)")} AS avg_count
FROM counted WHERE condition IS NOT NULL GROUP BY ALL"""


def cohort_attrition(spark: SparkSession, folder: str) -> DataFrame:
    """Count the samples and subjects remaining per project after each cohort inclusion criterion."""
    return enrolment.compute_attrition(TrialTables.open(spark, folder))


COHORT_ATTRITION_SQL = f"""
WITH {SHARES_CTE},
stepped AS (
    SELECT project, subject_id, step_no,
        (step_no < 1 OR condition = 'melanoma') AND (step_no < 2 OR treatment = 'miraclib')
        AND (step_no < 3 OR sample_type = 'pbmc') AND (step_no < 4 OR response IN ('yes', 'no'))
        AND (step_no < 5 OR total_count != 0) AS is_left
    FROM (SELECT *, unnest(range(6)) AS step_no FROM described LEFT JOIN totals USING (sample_id)))
SELECT project, step_no, count(*) FILTER (is_left) AS n_samples,
    count(DISTINCT subject_id) FILTER (is_left) AS n_subjects
FROM stepped GROUP BY ALL"""


def response_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the subject response rate and its confidence interval per condition and treatment."""
    return enrolment.compute_response_rate_intervals(TrialTables.open(spark, folder))


RESPONSE_RATES_SQL = f"""
WITH {ENRICHED_SAMPLES_CTE},
outcomes AS (
    SELECT condition, treatment, subject,
        last(response ORDER BY time_from_treatment_start NULLS FIRST, sample_id)
            FILTER (response IN ('yes', 'no')) AS outcome
    FROM described WHERE condition IS NOT NULL AND treatment IS NOT NULL GROUP BY ALL),
rates AS (
    SELECT condition, treatment, count(*) AS n_subjects, count(outcome) AS n_evaluable,
        count(*) FILTER (outcome = 'yes') AS n_responders, n_responders / nullif(n_evaluable, 0) AS rate,
        1.96 * 1.96 / nullif(n_evaluable, 0) AS k
    FROM outcomes GROUP BY condition, treatment)
SELECT * EXCLUDE (k),
    (rate + k / 2 - sqrt(k * rate * (1 - rate) + k * k / 4)) / (1 + k) AS ci_low,
    (rate + k / 2 + sqrt(k * rate * (1 - rate) + k * k / 4)) / (1 + k) AS ci_high
FROM rates"""


def baseline_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute baseline age and sex balance between responders and non-responders in each cohort."""
    return enrolment.compute_covariate_balance(TrialTables.open(spark, folder))


BASELINE_BALANCE_SQL = f"""
WITH {ENRICHED_SAMPLES_CTE},
arms AS (
    SELECT DISTINCT ON (subject, treatment, sample_type) * FROM described
    WHERE time_from_treatment_start = 0 AND response IN ('yes', 'no')
        AND condition || treatment || sample_type IS NOT NULL
    ORDER BY sample_id),
covariates AS (
    SELECT *, 'age' AS covariate, if(age BETWEEN 0 AND 120, age, NULL) AS x FROM arms
    UNION ALL SELECT *, 'male', CASE sex WHEN 'M' THEN 1 WHEN 'F' THEN 0 END FROM arms),
sided AS (SELECT *, if(response = 'yes', x, NULL) AS a, if(response = 'no', x, NULL) AS b FROM covariates)
SELECT condition, treatment, sample_type, covariate, count(a) AS n_resp, count(b) AS n_nonresp,
    avg(a) AS mean_resp, avg(b) AS mean_nonresp,
    (avg(a) - avg(b)) / nullif(sqrt((var_samp(a) + var_samp(b)) / 2), 0) AS smd
FROM sided GROUP BY ALL"""


def matched_nonresponders(spark: SparkSession, folder: str) -> DataFrame:
    """Match each baseline responder to the non-responder nearest in age with the same project and sex."""
    return enrolment.match_by_age(TrialTables.open(spark, folder))


MATCHED_NONRESPONDERS_SQL = f"""
WITH {ENRICHED_SAMPLES_CTE},
eligible AS (
    SELECT DISTINCT ON (subject) * FROM described
    WHERE {COHORT_PREDICATE} AND time_from_treatment_start = 0 AND response IN ('yes', 'no')
        AND project IS NOT NULL AND sex IN ('M', 'F') AND age BETWEEN 0 AND 120
    ORDER BY sample_id)
SELECT DISTINCT ON (r.subject) r.subject, r.project, c.subject AS matched_subject, abs(r.age - c.age) AS age_gap
FROM eligible AS r LEFT JOIN eligible AS c ON c.project = r.project AND c.sex = r.sex AND c.response = 'no'
WHERE r.response = 'yes' ORDER BY age_gap, c.subject_id"""


def visit_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the retention of baseline subjects at each time point, per condition and treatment."""
    return enrolment.compute_retention(TrialTables.open(spark, folder))


VISIT_RETENTION_SQL = f"""
WITH {ENRICHED_SAMPLES_CTE},
visits AS (
    SELECT condition, treatment, subject, time_from_treatment_start AS day FROM described
    WHERE condition IS NOT NULL AND treatment IS NOT NULL AND day >= 0
    QUALIFY min(day) OVER (PARTITION BY subject, treatment) = 0),
times AS (SELECT DISTINCT condition, treatment, day AS time_from_treatment_start FROM visits)
SELECT condition, treatment, time_from_treatment_start, count(DISTINCT subject) AS n_enrolled,
    count(DISTINCT subject) FILTER (day = time_from_treatment_start) AS n_sampled,
    count(DISTINCT subject) FILTER (day >= time_from_treatment_start) AS n_retained,
    n_retained / n_enrolled AS retention
FROM times JOIN visits USING (condition, treatment) GROUP BY condition, treatment, time_from_treatment_start"""
