"""Standard trial reports: population frequencies, the responder comparison and baseline subsets."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortspark.functions.sql_text import columns
from cohortspark.jobs.maintenance import withdraw_samples
from cohortspark.jobs.reports import (
    export_reports,
    publish_dashboard,
    report_baseline,
    report_frequencies,
    report_responders,
)
from cohortspark.jobs.trial import run_trial
from cohortspark.plans.baseline import (
    get_baseline_samples,
    count_samples,
    count_subjects,
    compute_mean_count,
)
from cohortspark.plans.comparisons import (
    compare_populations,
    compute_response_box_plots,
    get_significant_populations,
)
from cohortspark.plans.frequencies import cohort_shares, compute_frequencies_by_response
from cohortspark.queries.shared_sql import (
    BASELINE_CTE,
    BOX_PLOT_CTE,
    ENRICHED_SAMPLES_CTE,
    COHORT_PREDICATE,
    LOADED_CTE,
    RESPONDER_STATS_CTE,
    SHARES_CTE,
    rounded_quotient_sql,
)
from cohortspark.scratch import new_scratch_path
from cohortspark.session import run_concurrently, create_small_dataframe
from cohortspark.sources.sheet_csv import read_csv
from cohortspark.sources.store import Store
from cohortspark.sources.tables import TrialTables, read_table


def population_frequency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write a CSV report of population percentages per sample and return its rows."""
    return report_frequencies(
        TrialTables.open(spark, folder), Store.scratch(spark, "reports")
    )


POPULATION_FREQUENCY_REPORT_SQL = f"""
WITH {SHARES_CTE}
SELECT sample, total_count, population, count, {rounded_quotient_sql("100 * count::HUGEINT", "total_count")} AS percentage
FROM counted"""


def cohort_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unrounded percentages used in the responder comparison."""
    return compute_frequencies_by_response(TrialTables.open(spark, folder))


COHORT_FREQUENCIES_SQL = f"""
WITH {SHARES_CTE}
SELECT sample, response, population, count, total_count, percentage
FROM counted WHERE {COHORT_PREDICATE} AND response IN ('yes', 'no')"""


def responder_comparison_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the responder comparison with its box-plot statistics, and return the comparison."""
    return report_responders(
        TrialTables.open(spark, folder), Store.scratch(spark, "reports")
    )


RESPONDER_COMPARISON_REPORT_SQL = (
    f"WITH {SHARES_CTE}, {RESPONDER_STATS_CTE} SELECT * FROM responder_stats"
)


_CONTROL_TOTALS = {
    "population_freq.csv": "bigint(count)",
    "responder_stats.csv": "bigint(n_resp) + bigint(n_nonresp)",
}


def report_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Export both reports to fixed paths before and after withdrawals, and return a summary of each export."""
    input_tables = TrialTables.open(spark, folder)
    output_dir = new_scratch_path(spark, "delivery")
    remaining = withdraw_samples(
        input_tables,
        read_table(spark, folder, "withdrawals"),
        Store.scratch(spark, "warehouse"),
    )
    stages = {
        "first": input_tables,
        "second": input_tables.replacing(
            **{name: remaining.read(name) for name in remaining.tables}
        ),
    }

    def summarize_export(stage: str, path: str) -> tuple:
        report_df = read_csv(spark, f"{output_dir}/{path}")
        totals = report_df.selectExpr(
            "count(*)", f"coalesce(sum({_CONTROL_TOTALS[path]}), 0)"
        ).first()
        return stage, path, ",".join(report_df.columns[1:-1]), *totals

    summaries = []
    for stage, tables in stages.items():
        export_reports(tables, output_dir)
        summaries += run_concurrently(
            spark, [partial(summarize_export, stage, path) for path in _CONTROL_TOTALS]
        )
    return create_small_dataframe(
        spark,
        summaries,
        "stage string, path string, header string, n_rows long, control_total long",
    )


REPORT_DELIVERY_SQL = f"""
WITH {SHARES_CTE},
staged AS (
    SELECT 'first' AS stage, * FROM counted
    UNION ALL SELECT 'second', * FROM counted ANTI JOIN withdrawals ON sample = sample_code),
flagged AS (
    SELECT *, {COHORT_PREDICATE} AND response IN ('yes', 'no') AND percentage IS NOT NULL AS is_tested
    FROM (VALUES ('first'), ('second')) AS stages(stage) LEFT JOIN staged USING (stage))
SELECT stage, 'population_freq.csv' AS path, 'sample,total_count,population,count,percentage' AS header,
    count(sample) AS n_rows, coalesce(sum(count), 0)::BIGINT AS control_total
FROM flagged GROUP BY stage
UNION ALL
SELECT stage, 'responder_stats.csv',
    'population,n_resp,n_nonresp,median_resp,median_nonresp,median_diff,U,p_value,p_adj,significant',
    count(DISTINCT population) FILTER (is_tested), count(*) FILTER (is_tested)
FROM flagged GROUP BY stage"""


def significant_populations(spark: SparkSession, folder: str) -> DataFrame:
    """Return populations whose frequency differs significantly by response after multiple-testing correction."""
    return get_significant_populations(
        compare_populations(cohort_shares(TrialTables.open(spark, folder)))
    )


SIGNIFICANT_POPULATIONS_SQL = f"""
WITH {SHARES_CTE}, {RESPONDER_STATS_CTE} SELECT population FROM responder_stats WHERE significant"""


def box_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact quartiles and whiskers per population and response."""
    return compute_response_box_plots(
        cohort_shares(TrialTables.open(spark, folder)).drop("sample")
    ).summary()


BOX_SUMMARY_SQL = f"""
WITH {SHARES_CTE}, {BOX_PLOT_CTE}
SELECT population, response, count(*) AS n,
    least(q1, min(percentage) FILTER (percentage >= low_fence)) AS whisker_low, q1, median, q3,
    greatest(q3, max(percentage) FILTER (percentage <= high_fence)) AS whisker_high
FROM boxed GROUP BY population, response, q1, median, q3"""


def box_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return samples outside the box-plot whiskers for their population and response."""
    return compute_response_box_plots(
        cohort_shares(TrialTables.open(spark, folder))
    ).outliers()


BOX_OUTLIERS_SQL = f"""
WITH {SHARES_CTE}, {BOX_PLOT_CTE}
SELECT population, response, sample, percentage, if(percentage < q1, 'low', 'high') AS side
FROM boxed WHERE percentage NOT BETWEEN low_fence AND high_fence"""


def baseline_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Return the default cohort's samples at time 0, with subject, project, response and sex."""
    return get_baseline_samples(TrialTables.open(spark, folder))


BASELINE_COHORT_SQL = f"WITH {ENRICHED_SAMPLES_CTE}, {BASELINE_CTE} FROM baseline"


def samples_per_project(spark: SparkSession, folder: str) -> DataFrame:
    """Count baseline samples per project."""
    return count_samples(baseline_cohort(spark, folder), "project")


SAMPLES_PER_PROJECT_SQL = (
    f"{BASELINE_COHORT_SQL} SELECT project, count(*) AS n_samples GROUP BY ALL"
)


def subjects_by_response(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct baseline subjects by response."""
    return count_subjects(baseline_cohort(spark, folder), "response")


SUBJECTS_BY_RESPONSE_SQL = f"""
{BASELINE_COHORT_SQL} SELECT response, count(DISTINCT subject) AS n_subjects GROUP BY ALL"""


def subjects_by_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct baseline subjects by sex."""
    return count_subjects(baseline_cohort(spark, folder), "sex")


SUBJECTS_BY_SEX_SQL = f"{BASELINE_COHORT_SQL} SELECT sex, count(DISTINCT subject) AS n_subjects GROUP BY ALL"


def stratum_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean B-cell count of male melanoma responders at time 0."""
    return compute_mean_count(TrialTables.open(spark, folder)).toDF("avg_b_cells")


STRATUM_MEAN_SQL = f"""
WITH {SHARES_CTE}
SELECT {rounded_quotient_sql("sum(count)", "count(*)")} AS avg_b_cells FROM counted
WHERE (population, condition, sex, response, time_from_treatment_start)
    IS NOT DISTINCT FROM ('b_cell', 'melanoma', 'M', 'yes', 0)"""


def baseline_subset_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the baseline cohort's size and breakdowns, with the default stratum's mean B-cell count."""
    report_df = report_baseline(
        TrialTables.open(spark, folder), Store.scratch(spark, "reports")
    )
    return report_df.withColumnRenamed("avg_count", "avg_b_cells")


BASELINE_SUBSET_REPORT_SQL = f"""
SELECT 'baseline_size' AS section, 'all' AS label, count(*) AS n, NULL::DOUBLE AS avg_b_cells
FROM ({BASELINE_COHORT_SQL})
UNION ALL SELECT 'samples_per_project', *, NULL FROM ({SAMPLES_PER_PROJECT_SQL})
UNION ALL SELECT 'subjects_by_response', *, NULL FROM ({SUBJECTS_BY_RESPONSE_SQL})
UNION ALL SELECT 'subjects_by_sex', *, NULL FROM ({SUBJECTS_BY_SEX_SQL})
UNION ALL SELECT 'stratum_mean', 'b_cell', NULL, * FROM ({STRATUM_MEAN_SQL})"""


def trial_full_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load the sample sheet, write all reports and return the comparison with frequency and baseline row counts."""
    report_store = Store.scratch(spark, "reports")
    results = run_trial(
        read_table(spark, folder, "sample_sheet"),
        Store.scratch(spark, "warehouse"),
        report_store,
    )
    frequencies_df = report_store.snapshot().read("population_freq")
    row_counts_df = frequencies_df.groupBy("population").agg(
        *columns(n_frequency_rows="count(*)")
    )
    baseline_size = (
        results.baseline.filter("section = 'baseline_size'").select("n").scalar()
    )
    return results.comparison.join(row_counts_df, "population").withColumn(
        "n_baseline_samples", baseline_size
    )


TRIAL_FULL_RUN_SQL = f"""
WITH {LOADED_CTE},
described AS (
    SELECT s.sample, subject, u.project, u.condition, u.sex, s.treatment, s.sample_type, s.response,
        s.time_from_treatment_start
    FROM sheet_samples AS s JOIN sheet_subjects AS u USING (subject)),
{BASELINE_CTE},
cohort_shares AS (
    SELECT *, (100 * count::DOUBLE) / nullif(sum(count) OVER (PARTITION BY sample), 0) AS percentage
    FROM sheet_counts JOIN described USING (sample) WHERE {COHORT_PREDICATE}),
{RESPONDER_STATS_CTE}
SELECT *, (SELECT count(*) FROM sheet_counts AS c WHERE c.population = r.population) AS n_frequency_rows,
    (SELECT count(*) FROM baseline) AS n_baseline_samples
FROM responder_stats AS r"""


def dashboard_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the nine results dashboard tables and return their row counts."""
    published = publish_dashboard(
        TrialTables.open(spark, folder), Store.scratch(spark, "dashboard")
    )
    return published.row_counts(*sorted(published.tables)).toDF("panel", "n_rows")


DASHBOARD_TABLES_SQL = f"""
SELECT 'population_freq' AS panel, count(*) AS n_rows FROM ({POPULATION_FREQUENCY_REPORT_SQL})
UNION ALL SELECT 'responder_stats', count(*) FROM ({RESPONDER_COMPARISON_REPORT_SQL})
UNION ALL SELECT 'significant_populations', count(*) FROM ({SIGNIFICANT_POPULATIONS_SQL})
UNION ALL SELECT 'box_summary', count(*) FROM ({BOX_SUMMARY_SQL})
UNION ALL SELECT 'box_outliers', count(*) FROM ({BOX_OUTLIERS_SQL})
UNION ALL SELECT 'baseline_cohort', count(*) FROM ({BASELINE_COHORT_SQL})
UNION ALL SELECT 'samples_per_project', count(*) FROM ({SAMPLES_PER_PROJECT_SQL})
UNION ALL SELECT 'subjects_by_response', count(*) FROM ({SUBJECTS_BY_RESPONSE_SQL})
UNION ALL SELECT 'subjects_by_sex', count(*) FROM ({SUBJECTS_BY_SEX_SQL})"""
