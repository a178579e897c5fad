"""Helpers for comparing Spark results with DuckDB query results."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkStageInfo
from pyspark.sql import DataFrame, SparkSession

from cohortspark.queries.shared_sql import CORE_COUNTS_CTE, SHARES_CTE
from cohortspark.schema import CORE_POPULATIONS

_P_VALUE_COLUMNS = ("p_value", "p_adj", "p_adj_all")


def open_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory connection with a view for each Parquet table in a directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_same_rows(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order.

    Floats must agree to nine digits. P-values use a near-zero absolute tolerance so that tiny values are checked too.
    """
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in sort_fields:
        actual_col, expected_col = actual[field.name], expected[field.name]
        assert (
            actual_col.type.id == expected_col.type.id
        ), f"{field.name} is {actual_col.type}, not {expected_col.type}"
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{field.name} has other nulls"
            atol = 1e-300 if field.name in _P_VALUE_COLUMNS else 1e-9
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-9,
                atol,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col.cast(actual_col.type)):
            row_index = next(
                i
                for i, pair in enumerate(
                    zip(actual_col.to_pylist(), expected_col.to_pylist())
                )
                if pair[0] != pair[1]
            )
            raise AssertionError(
                f"{actual.slice(row_index, 1).to_pylist()} != {expected.slice(row_index, 1).to_pylist()}"
            )


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as plain tuples, in the order Spark returns them."""
    return [tuple(row) for row in df.collect()]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as plain tuples in ascending order, nulls first."""
    return collect_rows(df.orderBy(*df.columns))


@contextmanager
def watched_stages(spark: SparkSession) -> Iterator[list[SparkStageInfo]]:
    """Yield a list that is populated on exit with the stages of the jobs started inside the ``with`` block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    yield stages
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = (
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    )
    stages += filter(None, map(tracker.getStageInfo, stage_ids))


def query_trial(data_dir: str, query: str) -> pd.DataFrame:
    """Run a DuckDB ``SELECT`` that can reference the shared CTEs for shares and core counts."""
    return (
        open_duckdb(data_dir).sql(f"WITH {SHARES_CTE}, {CORE_COUNTS_CTE} {query}").df()
    )


def load_profiles(data_dir: str) -> pd.DataFrame:
    """Load samples and their metadata in id order, replacing core counts with centred log-ratio (CLR) profiles.

    Only samples whose core counts are all positive are included.
    """
    core_cols = list(CORE_POPULATIONS)
    samples = query_trial(
        data_dir, "FROM core_counts JOIN described USING (sample_id) ORDER BY sample_id"
    )
    samples = samples[(samples[core_cols].astype(float) > 0).all(axis=1)]
    log_counts = np.log(samples[core_cols].astype(float))
    return samples.assign(**log_counts.sub(log_counts.mean(axis=1), axis=0))
