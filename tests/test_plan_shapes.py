"""Test the scans and shuffles in the core analyses' physical plans when inputs are too large to broadcast."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from cohortspark import scratch
from cohortspark.jobs.reports import report_responders
from cohortspark.plans import frequencies, laboratory
from cohortspark.plans.audits import count_constraint_violations
from cohortspark.plans.baseline import get_baseline_samples
from cohortspark.plans.frequencies import cohort_shares
from cohortspark.plans.longitudinal import trends
from cohortspark.plans.normalise import NormalisedSheet
from cohortspark.plans.sheet import ValidatedSheet, flag_validation_errors
from cohortspark.schema import CORE_POPULATIONS, STORED_TABLE_SCHEMAS, TIME
from cohortspark.sources.tables import TrialTables, read_table
from tests.compare import collect_sorted_rows


@pytest.fixture
def explain(capsys):
    def capture_plan(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_cohort_shares_scans_counts_once_and_shuffles_each_side_once(
    crowded, small_trial, explain
):
    plan = explain(cohort_shares(TrialTables.open(crowded, small_trial)))
    assert len(re.findall(r"FileScan parquet \[sample_id\S*count#", plan)) == 1
    assert plan.count("Exchange hashpartitioning(sample_id") == 2


def test_small_cohort_prefilters_counts_with_broadcast_semi_join(
    crowded, medium_trial, explain
):
    tables = TrialTables.open(crowded, medium_trial)
    expected = collect_sorted_rows(cohort_shares(tables))
    crowded.conf.set("spark.sql.autoBroadcastJoinThreshold", "20kb")
    filtered_df = cohort_shares(tables)
    assert re.search(
        r"BroadcastHashJoin \[sample_id.*LeftSemi.*\n.*\n.*FileScan.*count#",
        explain(filtered_df),
    )
    assert collect_sorted_rows(filtered_df) == expected


def test_cohort_too_large_to_broadcast_still_prefilters_counts(crowded, sieved):
    counts = crowded.range(2000).selectExpr(
        "id div 2 AS sample_id", "id % 2 AS population_id", "id AS count"
    )
    tables = TrialTables(crowded, {"cell_counts": counts}.get)
    cohort = crowded.range(0, 1000, 10).toDF("sample_id")
    crowded.conf.set("spark.sql.autoBroadcastJoinThreshold", "100b")
    assert frequencies.get_sample_counts(tables, cohort, selective=True).count() == 200
    assert sieved[0].candidates.count() == 200


def test_baseline_uses_predicate_pushdown_and_column_pruning(
    crowded, small_trial, explain
):
    plan = explain(
        get_baseline_samples(TrialTables.open(crowded, small_trial)), "formatted"
    )
    assert (
        "EqualTo(time_from_treatment_start,0)" in plan
        and "EqualTo(condition_name,melanoma)" in plan
    )
    assert "age:bigint" not in plan and "cell_counts" not in plan


def test_cleaning_avoids_shuffles_and_python_udfs_and_stays_within_jit_limit(
    spark, small_trial, explain
):
    validated_df = flag_validation_errors(
        read_table(spark, small_trial, "sample_sheet")
    )
    assert not re.search("Exchange|Python", explain(validated_df))
    # The JVM does not JIT-compile methods larger than 8000 bytes.
    assert (
        max(
            map(
                int,
                re.findall(
                    r"maxMethodCodeSize:(\d+)", explain(validated_df, "codegen")
                ),
            )
        )
        < 8000
    )


def test_audit_scans_each_table_once(crowded, small_trial, explain):
    plan = explain(count_constraint_violations(TrialTables.open(crowded, small_trial)))
    assert plan.count("FileScan") == len(STORED_TABLE_SCHEMAS)


def test_deduplication_shuffles_only_duplicate_samples(crowded, sieved):
    key_exprs = [
        "id AS row_ord",
        "'p' AS project",
        "'a' AS subject",
        "concat('s', id % 30) AS sample",
    ]
    sheet = crowded.range(32).selectExpr(
        *key_exprs, *(f"nullif(id, 31) AS {name}" for name in CORE_POPULATIONS)
    )
    b_cells = NormalisedSheet(ValidatedSheet(sheet).accepted).cell_counts.filter(
        "population_id = 1"
    )
    assert dict(b_cells.drop("population_id").collect()) == {1: 30} | {
        i + 1: i for i in range(1, 30)
    }
    assert sorted(row.row_ord for row in sieved[0].candidates.collect()) == [
        0,
        1,
        30,
        31,
    ]


def test_large_sheet_ids_are_assigned_without_global_sort(
    crowded, explain, monkeypatch
):
    key_exprs = [
        "299 - id AS row_ord",
        "'p' AS project",
        "concat('u', id % 7) AS subject",
        "string(id % 290) AS sample",
    ]
    sheet = crowded.range(300).selectExpr(
        *key_exprs, "id % 100 AS age", *(f"id AS {name}" for name in CORE_POPULATIONS)
    )
    plans, original_write = [], scratch._write

    def record_plan_and_write(df: DataFrame, path: str, **options: str) -> DataFrame:
        plans.append(explain(df))
        return original_write(df, path, **options)

    monkeypatch.setattr(scratch, "_write", record_plan_and_write)
    normalised = NormalisedSheet(ValidatedSheet(sheet).accepted)
    subjects = normalised.subjects.select("subject_id", "subject_code", "age").collect()
    samples = normalised.samples.select(
        "sample_id", "sample_code", "subject_id"
    ).collect()
    assert sorted(subjects) == [(i + 1, f"u{(299 - i) % 7}", 99 - i) for i in range(7)]
    assert sorted(samples) == [
        (i + 1, str((299 - i) % 290), i % 7 + 1) for i in range(290)
    ]
    assert plans and not any("rangepartitioning(row_ord" in plan for plan in plans)


def test_large_subject_table_is_not_broadcast_despite_small_file_size(crowded, explain):
    key_exprs = [
        "id AS row_ord",
        "'p' AS project",
        "concat('u', id) AS subject",
        "concat('s', id) AS sample",
    ]
    sheet = crowded.range(20_000).selectExpr(
        *key_exprs, *(f"1 AS {name}" for name in CORE_POPULATIONS)
    )
    crowded.conf.set("spark.sql.autoBroadcastJoinThreshold", "200kb")
    samples = NormalisedSheet(ValidatedSheet(sheet).accepted).samples
    assert "SortMergeJoin [subject#" in explain(samples)
    assert samples.filter("sample_id = subject_id").count() == 20_000


@pytest.fixture
def subject_shuffles(spark, small_trial, explain, monkeypatch):
    """Return a function that lists the keys and partition counts of an analysis's shuffles by subject.

    COUNTS_PER_TASK is patched so that the trial's cell counts fill 50 tasks.
    """
    tables = TrialTables.open(spark, small_trial)
    monkeypatch.setattr(
        frequencies, "COUNTS_PER_TASK", tables["cell_counts"].count() // 50
    )
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)

    def get_shuffles(analysis) -> list[str]:
        plan = re.sub(r"#\d+L?", "", explain(analysis(tables)))
        return re.findall(r"Exchange hashpartitioning\((subject_id[^)]*)\)", plan)

    return get_shuffles


def test_trends_shuffle_once_into_fixed_size_partitions(subject_shuffles):
    assert subject_shuffles(trends) == ["subject_id, 50"]


def test_replicate_precision_uses_fixed_size_partitions(subject_shuffles):
    assert subject_shuffles(laboratory.precision_of_replicates) == [
        f"subject_id, {TIME}, 50"
    ]


def test_sample_type_agreement_uses_fixed_size_partitions(subject_shuffles):
    assert subject_shuffles(laboratory.agreement_of_sample_types) == [
        f"subject_id, {TIME}, 50"
    ]
