"""Queries that replay recorded input through the streaming jobs, stopping and resuming each between batches."""

from pyspark.sql import DataFrame, SparkSession

from cohortspark.queries.shared_sql import (
    ACCEPTED_CTE,
    CORRECTED_COUNTS_CTE,
    ENRICHED_SAMPLES_CTE,
    COHORT_PREDICATE,
    QUARTILE_EXPRS,
    SHARES_CTE,
    benjamini_hochberg_sql,
    expand_template,
    mann_whitney_sql,
)
from cohortspark.sources.store import Store
from cohortspark.sources.tables import TrialTables, read_table
from cohortspark.streaming import counts, monitors, sheets
from cohortspark.streaming.replay import ReplaySource, replay

_SOUND_SAMPLES = f"""{ACCEPTED_CTE},
sound AS (SELECT * FROM judged WHERE NOT row_fault AND NOT subject_fault),
first_of_sample AS (SELECT DISTINCT ON (sample) * FROM sound ORDER BY row_ord)"""


def _load_recording(
    spark: SparkSession, folder: str, delivery: str, arrival: str = "received_at"
) -> ReplaySource:
    return ReplaySource(read_table(spark, folder, delivery), delivery, arrival)


def stream_sheet_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the sample sheet stream and return one row per sample from the output tables."""
    sheet_source = _load_recording(spark, folder, "sample_sheet")
    job = sheets.ingest_sheets(sheet_source.stream, Store.scratch(spark, "ingest"))
    return sheets.ingested_sheet(replay(job, sheet_source))


STREAM_SHEET_INGEST_SQL = f"""
WITH {_SOUND_SAMPLES},
first_of_subject AS (SELECT DISTINCT ON (subject) * FROM sound ORDER BY row_ord),
last_counts AS (SELECT sample, {expand_template("arg_max($, row_ord) FILTER ($ IS NOT NULL) AS $")} FROM sound GROUP BY ALL)
SELECT u.project, subject, nullif(u.condition, '') AS condition, u.age, u.sex,
    nullif(s.treatment, '') AS treatment, s.response, s.sample, nullif(s.sample_type, '') AS sample_type,
    s.time_from_treatment_start, {expand_template("c.$")}
FROM first_of_sample AS s JOIN last_counts AS c USING (sample) JOIN first_of_subject AS u USING (subject)"""


def stream_baseline_enrolment(spark: SparkSession, folder: str) -> DataFrame:
    """Update the baseline cohort size per project as sheet rows arrive, and return the final state."""
    sheet_source = _load_recording(spark, folder, "sample_sheet")
    return replay(
        sheets.track_enrolment(sheet_source.stream, Store.scratch(spark, "enrolment")),
        sheet_source,
    ).read("enrolment")


STREAM_BASELINE_ENROLMENT_SQL = f"""
WITH {_SOUND_SAMPLES}
SELECT project, count(*) AS n_samples, count(DISTINCT subject) AS n_subjects,
    count(DISTINCT subject) FILTER (response = 'yes') AS n_responders
FROM first_of_sample WHERE {COHORT_PREDICATE} AND time_from_treatment_start = 0 GROUP BY ALL"""


def stream_count_upserts(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert incoming readings into a copy of the stored counts, and return all counts."""
    readings = _load_recording(spark, folder, "count_feed")
    job = counts.apply_readings(
        readings.stream, TrialTables.open(spark, folder), Store.scratch(spark, "counts")
    )
    return counts.current_counts(replay(job, readings))


STREAM_COUNT_UPSERTS_SQL = f"WITH {CORRECTED_COUNTS_CTE} SELECT * FROM corrected_counts"


def stream_responder_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Update the responder comparison as readings arrive, and return the final result."""
    readings = _load_recording(spark, folder, "count_feed")
    tables = TrialTables.open(spark, folder)
    job = counts.monitor_responders(
        readings.stream, tables, Store.scratch(spark, "monitor")
    )
    return replay(job, readings).read("responder_stats")


STREAM_RESPONDER_MONITOR_SQL = f"""
WITH {ENRICHED_SAMPLES_CTE}, {CORRECTED_COUNTS_CTE},
current_shares AS (
    SELECT population_id, response,
        (100 * count::DOUBLE) / nullif(sum(count) OVER (PARTITION BY sample_id), 0) AS percentage
    FROM corrected_counts JOIN described USING (sample_id) WHERE {COHORT_PREDICATE}),
named AS (
    SELECT population_name AS population, response, percentage
    FROM current_shares JOIN cell_populations USING (population_id)),
{mann_whitney_sql("named", "population")}
SELECT * FROM {benjamini_hochberg_sql("two_armed")}"""


def stream_outlier_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts for incoming readings that would make a stored sample's population frequency an outlier."""
    readings = _load_recording(spark, folder, "count_feed")
    tables = TrialTables.open(spark, folder)
    job = counts.alert_on_outliers(
        readings.stream, tables, Store.scratch(spark, "alerts")
    )
    return replay(job, readings).read("alerts")


STREAM_OUTLIER_ALERTS_SQL = f"""
WITH {SHARES_CTE},
boxes AS (SELECT sample_type, population, {QUARTILE_EXPRS} FROM shares GROUP BY ALL),
readings AS (
    SELECT DISTINCT feed_id, sample_code AS sample, population_name AS population, count AS reading
    FROM count_feed WHERE count >= 0),
judged AS (
    SELECT feed_id, sample, population, q1, q3,
        (100 * reading::DOUBLE) / nullif(coalesce(total_count, 0) - coalesce(count, 0) + reading, 0) AS percentage
    FROM readings JOIN described USING (sample) JOIN boxes USING (sample_type, population)
    LEFT JOIN totals USING (sample_id)
    LEFT JOIN (SELECT sample, population, count FROM counted) USING (sample, population))
SELECT feed_id, sample, population, percentage, if(percentage < q1, 'low', 'high') AS side
FROM judged WHERE percentage NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)"""


def stream_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Count incoming readings by measurement date and population, and return the final counts."""
    readings = _load_recording(spark, folder, "count_feed")
    job = monitors.track_daily_volume(readings.stream, Store.scratch(spark, "volume"))
    return monitors.DAILY_VOLUME.read(replay(job, readings))


STREAM_DAILY_VOLUME_SQL = """
SELECT make_timestamp(epoch_us(measured_at))::DATE AS measured_day, population_name, count(*) AS n_readings,
    count(*) FILTER (count IS NULL OR count < 0) AS n_invalid,
    coalesce(sum(count) FILTER (count >= 0), 0)::BIGINT AS total_count,
    count(*) FILTER (received_at > measured_at + INTERVAL 24 HOURS) AS n_late
FROM (SELECT DISTINCT * FROM count_feed) GROUP BY ALL"""


def stream_panel_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Track which core population counts have been received for each sample, and return the final status."""
    readings = _load_recording(spark, folder, "count_feed")
    job = monitors.track_panels(readings.stream, Store.scratch(spark, "panels"))
    return monitors.PANEL_STATUS.read(replay(job, readings))


STREAM_PANEL_COMPLETION_SQL = f"""
WITH arrivals AS (
    SELECT sample_code, population_name, min(received_at) AS arrival, arg_max(count, feed_id) AS count
    FROM count_feed WHERE sample_code IS NOT NULL AND population_name IN ({expand_template("'$'")}) AND count >= 0
    GROUP BY ALL)
SELECT sample_code, count(*) AS n_populations, min(arrival) AS first_received_at,
    if(count(*) = 5, max(arrival), NULL) AS completed_at, if(count(*) = 5, sum(count), NULL)::BIGINT AS core_total
FROM arrivals GROUP BY ALL"""


def stream_withdrawn_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Use a stream-stream join to find readings received at or after their sample's withdrawal request."""
    readings = _load_recording(spark, folder, "count_feed")
    withdrawals = _load_recording(spark, folder, "withdrawals", arrival="requested_at")
    job = monitors.catch_withdrawn_readings(
        readings.stream, withdrawals.stream, Store.scratch(spark, "withdrawn")
    )
    return replay(job, readings, withdrawals).read("withdrawn_readings")


STREAM_WITHDRAWN_READINGS_SQL = """
SELECT DISTINCT feed_id, request_id, sample_code, requested_at, received_at
FROM count_feed JOIN withdrawals USING (sample_code) WHERE received_at >= requested_at"""
