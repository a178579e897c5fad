"""Test that streaming results are independent of arrival order, failures and restarts."""

import os
import random
import shutil
import time
from dataclasses import dataclass, replace
from datetime import timedelta
from operator import methodcaller

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohortspark.queries import streams
from cohortspark.sources.store import Store
from cohortspark.sources.tables import TrialTables, read_table
from cohortspark.streaming import counts, monitors, sheets, sink
from cohortspark.streaming.sink import UpdateModeTable, StreamJob, read_delivery_stream
from tests.compare import assert_same_rows, open_duckdb, collect_sorted_rows
from tests.trials import create_constrained_session

JOBS = {
    "sheet_ingest": (["sample_sheet"], sheets.ingest_sheets, sheets.ingested_sheet),
    "baseline_enrolment": (
        ["sample_sheet"],
        sheets.track_enrolment,
        methodcaller("read", "enrolment"),
    ),
    "count_upserts": (
        ["count_feed", "tables"],
        counts.apply_readings,
        counts.current_counts,
    ),
    "responder_monitor": (
        ["count_feed", "tables"],
        counts.monitor_responders,
        methodcaller("read", "responder_stats"),
    ),
    "outlier_alerts": (
        ["count_feed", "tables"],
        counts.alert_on_outliers,
        methodcaller("read", "alerts"),
    ),
    "daily_volume": (
        ["count_feed"],
        monitors.track_daily_volume,
        monitors.DAILY_VOLUME.read,
    ),
    "panel_completion": (
        ["count_feed"],
        monitors.track_panels,
        monitors.PANEL_STATUS.read,
    ),
    "withdrawn_readings": (
        ["count_feed", "withdrawals"],
        monitors.catch_withdrawn_readings,
        methodcaller("read", "withdrawn_readings"),
    ),
}


@dataclass(frozen=True)
class FailsAfterPublishing(StreamJob):
    """Streaming job that fails after committing a batch to the store but before Spark checkpoints the commit."""

    def apply_once(self, batch_df, batch_id):
        super().apply_once(batch_df, batch_id)
        raise RuntimeError("planned failure")


def with_failure_before_publish(job: StreamJob) -> StreamJob:
    def apply_batch(batch_df, txn):
        job.apply_batch(batch_df, txn)
        raise RuntimeError("planned failure")

    return replace(job, apply_batch=apply_batch)


@pytest.mark.parametrize("name", JOBS)
def test_results_are_unaffected_by_out_of_order_data_and_failures(
    spark, awkward_trial, tmp_path, name
):
    session = spark.newSession()
    original_conf = session.conf.getAll
    inputs, make_job, read_result = JOBS[name]
    store = Store(session, tmp_path / "store")

    def stage_input(source: str, part: int):
        table = pq.read_table(f"{awkward_trial}/{source}.parquet")
        shuffled_indices = random.Random(0).sample(range(len(table)), len(table))
        (tmp_path / source).mkdir(exist_ok=True)
        pq.write_table(
            table.take(shuffled_indices[part::3]), tmp_path / source / f"{part}.parquet"
        )
        modified_at = time.time() - part * timedelta(weeks=5).total_seconds()
        os.utime(tmp_path / source / f"{part}.parquet", (modified_at, modified_at))
        return read_delivery_stream(session, str(tmp_path / source), source)

    def stage_inputs_and_create_job(part: int) -> StreamJob:
        tables = TrialTables.open(session, awkward_trial)
        return make_job(
            *(
                tables if source == "tables" else stage_input(source, part)
                for source in inputs
            ),
            store,
        )

    with pytest.raises(StreamingQueryException, match="planned failure"):
        with_failure_before_publish(stage_inputs_and_create_job(0)).catch_up()
    with pytest.raises(StreamingQueryException, match="planned failure"):
        FailsAfterPublishing(**vars(stage_inputs_and_create_job(1))).catch_up()
    stage_inputs_and_create_job(2).catch_up()
    assert session.conf.getAll == original_conf

    expected = open_duckdb(awkward_trial).sql(
        getattr(streams, f"STREAM_{name.upper()}_SQL")
    )
    assert_same_rows(read_result(store.snapshot()), expected.to_arrow_table())


def test_invalid_readings_are_quarantined_once_with_reason(
    spark, awkward_trial, tmp_path
):
    readings_df = read_table(spark, awkward_trial, "count_feed")
    store = Store(spark, tmp_path)
    job = counts.apply_readings(
        readings_df, TrialTables.open(spark, awkward_trial), store
    )
    for batch_id in range(2):
        job.apply_once(readings_df, batch_id)
    expected = open_duckdb(awkward_trial).sql("""SELECT DISTINCT count_feed.*,
            CASE WHEN sample_id IS NULL THEN 'unknown_sample' WHEN population_id IS NULL THEN 'unknown_population'
                 WHEN count IS NULL THEN 'no_count' WHEN count < 0 THEN 'negative_count' END AS reason
        FROM count_feed LEFT JOIN samples USING (sample_code) LEFT JOIN cell_populations USING (population_name)
        WHERE reason IS NOT NULL""")
    assert_same_rows(counts.REJECTED.read(store.snapshot()), expected.to_arrow_table())


def test_responder_stats_are_not_recomputed_when_cohort_counts_are_unchanged(
    spark, awkward_trial, tmp_path
):
    readings_df = read_table(spark, awkward_trial, "count_feed")
    store = Store(spark, tmp_path)
    job = counts.monitor_responders(
        readings_df, TrialTables.open(spark, awkward_trial), store
    )
    job.apply_once(readings_df, 0)
    published_tables = store.snapshot().tables
    for batch_id, batch_df in enumerate(
        [readings_df.filter("sample_code = 'nobody'"), readings_df], start=1
    ):
        job.apply_once(batch_df, batch_id)
    assert store.snapshot().tables == published_tables


def test_outlier_alerts_read_only_matching_panel_file_for_small_batch(
    spark, awkward_trial, tmp_path
):
    session = create_constrained_session(spark, task_rows=1000)
    folder = shutil.copytree(awkward_trial, tmp_path / "trial")
    batch_df = read_table(session, folder, "count_feed").filter("sample_code = 'S10'")
    store = Store(session, tmp_path)
    job = counts.alert_on_outliers(batch_df, TrialTables.open(session, folder), store)
    panel_files = list(tmp_path.glob("v*/panels/*.parquet"))
    unrelated_files = [
        path
        for path in panel_files
        if "S10" not in pq.read_table(path)["sample_code"].to_pylist()
    ]
    # Deliberately corrupt these files so that any attempt to read them fails.
    for path in (
        *unrelated_files,
        folder / "cell_counts.parquet",
        folder / "samples.parquet",
    ):
        path.write_bytes(bytes(path.stat().st_size))
    job.apply_once(batch_df, 0)

    expected = (
        open_duckdb(awkward_trial)
        .sql(streams.STREAM_OUTLIER_ALERTS_SQL)
        .filter("sample = 'S10'")
    )
    assert len(unrelated_files) > 5 and len(expected) > 0
    assert_same_rows(store.snapshot().read("alerts"), expected.to_arrow_table())


def test_salt_count_uses_initial_state_partition_count(spark, awkward_trial, tmp_path):
    store = Store(spark, tmp_path)
    assert [
        sink.state_partitions(store, requested) for requested in (400, 8, None)
    ] == [400] * 3
    input_dfs = (
        read_table(spark, awkward_trial, name) for name in ("count_feed", "withdrawals")
    )
    job = monitors.catch_withdrawn_readings(*input_dfs, store)
    assert "sequence(0, 79," in job.rows._jdf.queryExecution().analyzed().toString()


def test_compaction_keeps_latest_row_per_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sink, "FOLDERS_PER_MERGE", 2)
    table = UpdateModeTable("latest", ["key"])
    store = Store(spark, tmp_path)
    for batch_id in range(9):
        batch_df = spark.range(batch_id, batch_id + 2).selectExpr(
            "id AS key", f"{batch_id} AS value"
        )
        StreamJob(batch_df, store, table.apply).apply_once(batch_df, batch_id)
        assert len(store.snapshot().paths("latest")) == (batch_id + 1).bit_count()
    assert collect_sorted_rows(table.read(store.snapshot())) == [
        (key, min(key, 8)) for key in range(10)
    ]
