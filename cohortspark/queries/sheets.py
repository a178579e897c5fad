"""Queries that read, clean and validate raw sample sheets."""

from pyspark.sql import DataFrame, SparkSession

from cohortspark.operators.partitions import repartition_small_input
from cohortspark.plans import sheet_quality
from cohortspark.plans.sheet import ValidatedSheet, clean_sheet
from cohortspark.queries.shared_sql import (
    ACCEPTED_CTE,
    CLEANED_CTE,
    ENRICHED_SAMPLES_CTE,
    MISSING_TOKEN_LIST,
    expand_template,
)
from cohortspark.schema import (
    CORE_POPULATIONS,
    TIME,
    get_integer_columns,
    get_sheet_columns,
)
from cohortspark.sources.csv_files import CsvFiles
from cohortspark.sources.sheet_csv import SheetFiles
from cohortspark.sources.store import Store
from cohortspark.sources.tables import TrialTables, read_table


def sheet_file_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read all input CSV files into the 15-column sheet schema, with each record's source file and position."""
    return SheetFiles(
        CsvFiles.of_texts(read_table(spark, folder, "sheet_files"))
    ).sheet_rows()


def sheet_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing and extra columns per input file so that a laboratory can fix them all at once."""
    return SheetFiles(
        CsvFiles.of_texts(read_table(spark, folder, "sheet_files"))
    ).check_headers()


def sheet_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Return all sample sheet rows with columns cast and values normalized."""
    return clean_sheet(
        repartition_small_input(read_table(spark, folder, "sample_sheet"))
    )


SHEET_CLEANING_SQL = f"WITH {CLEANED_CTE} SELECT * EXCLUDE (received_at) FROM cleaned"


def sheet_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Count sample sheet violations of each validation rule enforced by ``load_sheet(strict=True)``."""
    return ValidatedSheet(read_table(spark, folder, "sample_sheet")).violations()


SHEET_VALIDATION_SQL = f"""
WITH {ACCEPTED_CTE},
first_rows AS (SELECT DISTINCT ON (subject) * FROM judged WHERE subject != '' ORDER BY row_ord),
tallies(rule, n_violations, first_row_ord) AS (
    {expand_template("SELECT '$', count(*), min(row_ord) FROM judged WHERE $ UNION ALL",
          ("no_subject", "no_sample", "bad_number", "negative_count"), " ")}
    {expand_template("SELECT '$', count(*), min(row_ord) FROM first_rows WHERE $",
          ("no_project", "bad_age", "bad_sex"), " UNION ALL ")})
SELECT *, n_violations = 0 AS passed FROM tallies"""


def sheet_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write rejected rows to quarantine unmodified, and return their identifiers and error codes."""
    with Store.scratch(spark, "quarantine").change() as transaction:
        transaction.write(
            "quarantine",
            ValidatedSheet(read_table(spark, folder, "sample_sheet")).quarantine,
        )
    return (
        transaction.preview()
        .read("quarantine")
        .select("row_ord", "subject", "sample", "faults")
    )


_ERROR_CODES = (
    "bad_age",
    "bad_number",
    "bad_sex",
    "negative_count",
    "no_project",
    "no_sample",
    "no_subject",
)
SHEET_QUARANTINE_SQL = f"""
WITH {ACCEPTED_CTE}
SELECT row_ord, s.subject, s.sample, concat_ws(',', {expand_template("if($, '$', NULL)", _ERROR_CODES)}) AS faults
FROM judged JOIN sample_sheet AS s USING (row_ord) WHERE NOT ok"""


def sheet_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find conflicting attribute values among rows for the same subject or sample."""
    return sheet_quality.find_conflicts(
        ValidatedSheet(read_table(spark, folder, "sample_sheet"))
    )


SHEET_CONFLICTS_SQL = f"""
WITH {ACCEPTED_CTE},
stated(entity, code, attribute, value, row_ord) AS (
    {expand_template("SELECT 'subject', subject, '$', $::VARCHAR, row_ord FROM judged WHERE NOT row_fault UNION ALL",
          ("project", "condition", "age", "sex"), " ")}
    {expand_template("SELECT 'sample', sample, '$', $::VARCHAR, row_ord FROM judged WHERE NOT row_fault",
          ("subject", "treatment", "response", "sample_type", TIME, *CORE_POPULATIONS), " UNION ALL ")})
SELECT entity, code, attribute, count(DISTINCT value) AS n_values, count(*) AS n_rows,
    arg_min(value, row_ord) AS earliest_value, arg_max(value, row_ord) AS latest_value
FROM stated WHERE value != '' GROUP BY ALL HAVING n_values > 1"""


def stored_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find sheet values that conflict with stored subjects or samples and would be ignored by a merge."""
    accepted_df = ValidatedSheet(read_table(spark, folder, "sample_sheet")).accepted
    return sheet_quality.find_conflicts_with_stored(
        accepted_df, TrialTables.open(spark, folder)
    )


_SUBJECT_ATTRIBUTE_TEMPLATE = """
    SELECT 'subject', subject, '$', s.$::VARCHAR, a.$::VARCHAR, row_ord
    FROM accepted AS a JOIN stored_subjects AS s USING (subject)"""
_SAMPLE_ATTRIBUTE_TEMPLATE = """
    SELECT 'sample', sample, '$', s.$::VARCHAR, a.$::VARCHAR, row_ord
    FROM accepted AS a JOIN described AS s USING (sample)"""
STORED_CONFLICTS_SQL = f"""
WITH {ACCEPTED_CTE}, {ENRICHED_SAMPLES_CTE},
stored_subjects AS (
    SELECT subject_code AS subject, project_code AS project, condition_name AS condition, age, sex
    FROM subjects LEFT JOIN projects USING (project_id) LEFT JOIN conditions USING (condition_id)),
compared(entity, code, attribute, stored_value, sheet_value, row_ord) AS (
    {expand_template(_SUBJECT_ATTRIBUTE_TEMPLATE, ("project", "condition", "age", "sex"), " UNION ALL ")} UNION ALL
    {expand_template(_SAMPLE_ATTRIBUTE_TEMPLATE, ("subject", "treatment", "response", "sample_type", TIME), " UNION ALL ")})
SELECT * EXCLUDE (row_ord), count(*) AS n_rows, min(row_ord) AS first_row_ord
FROM compared WHERE sheet_value != '' AND sheet_value IS DISTINCT FROM stored_value GROUP BY ALL"""


def sheet_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each column per project, counting missing values and values discarded during cleaning."""
    return sheet_quality.profile_columns(read_table(spark, folder, "sample_sheet"))


_COLUMN_FIELDS_TEMPLATE = """
    SELECT nullif(c.project, ''), '$', s.$, nullif(c.$::VARCHAR, '')
    FROM cleaned AS c JOIN sample_sheet AS s USING (row_ord)"""
SHEET_COLUMN_PROFILE_SQL = f"""
WITH {CLEANED_CTE},
fields(project, column_name, delivered, value) AS ({expand_template(_COLUMN_FIELDS_TEMPLATE, get_sheet_columns(), " UNION ALL ")}),
typed AS (
    SELECT *, coalesce(delivered, '') IN {MISSING_TOKEN_LIST} AS is_missing,
        if(column_name IN ({expand_template("'$'", get_integer_columns())}), value, NULL)::BIGINT AS number
    FROM fields)
SELECT project, column_name, count(*) AS n_rows, count(*) FILTER (is_missing) AS n_missing,
    count(*) FILTER (NOT is_missing AND value IS NULL) AS n_unusable, count(DISTINCT value) AS n_distinct,
    min(number) AS min_value, max(number) AS max_value
FROM typed GROUP BY ALL"""


def approx_distinct_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cumulative number of distinct subjects and samples received by the end of each month."""
    return sheet_quality.estimate_cumulative_deliveries(
        read_table(spark, folder, "sample_sheet")
    )


def subject_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of subject codes linked by shared sample codes."""
    return sheet_quality.find_linked_subjects(read_table(spark, folder, "sample_sheet"))


SUBJECT_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE {CLEANED_CTE},
pairs AS MATERIALIZED (SELECT DISTINCT subject, sample FROM cleaned WHERE subject != '' AND sample != ''),
links AS MATERIALIZED (SELECT DISTINCT a.subject, b.subject AS other FROM pairs a JOIN pairs b USING (sample)),
reached AS (
    SELECT * FROM links
    UNION SELECT reached.subject, links.other FROM reached JOIN links ON links.subject = reached.other)
SELECT reached.subject, min(other) AS group_subject, count(DISTINCT other) AS n_subjects,
    count(DISTINCT sample) AS n_samples
FROM reached JOIN pairs ON pairs.subject = other GROUP BY ALL HAVING n_subjects > 1"""
