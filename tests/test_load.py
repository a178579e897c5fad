"""Test the load job on a sample sheet small enough to verify by hand."""

import pytest
from pyspark.sql.functions import col, when
from cohortspark.jobs.reports import export_sheet
from cohortspark.plans.audits import count_constraint_violations
from cohortspark.sources.tables import TrialTables
from tests.compare import collect_sorted_rows
from tests.trials import write_tables


def collect_tables(tables: TrialTables) -> dict[str, list[tuple]]:
    return {name: collect_sorted_rows(df) for name, df in tables.all().items()}


def with_row_values(sheet, row_ord: int, **fields):
    is_target_row = col("row_ord") == row_ord
    updates = {
        name: when(is_target_row, value).otherwise(col(name))
        for name, value in fields.items()
    }
    return sheet.withColumns(updates)


def test_audit_counts_null_duplicate_and_range_violations(spark, tmp_path):
    invalid_tables = {
        "projects": [(1, "a"), (1, "b"), (2, "b"), (3, "b"), (None, None), (None, "B")],
        "cell_counts": [
            (1, 1, 5),
            (1, 1, -5),
            (1, None, 5),
            (1, None, 5),
            (2, 1, None),
        ],
    }
    violations = count_constraint_violations(
        TrialTables.open(spark, write_tables(tmp_path, invalid_tables))
    )
    assert collect_sorted_rows(violations.filter("n_violations > 0")) == [
        ("cell_counts", "count_range", 1),
        ("cell_counts", "not_null", 3),
        ("cell_counts", "primary_key", 1),
        ("projects", "not_null", 2),
        ("projects", "primary_key", 1),
        ("projects", "unique_name", 2),
    ]
