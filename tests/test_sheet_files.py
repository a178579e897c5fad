"""Test CSV sheet parsing against Python's csv module. The malformed files are synthetic test data."""

import csv
import io
import random
import re

import pyarrow.parquet as pq
import pytest
from cohortspark.functions.cleaning import MISSING_TOKENS
from cohortspark.queries import sheets
from cohortspark.schema import OPTIONAL_COLUMNS, get_required_columns, get_sheet_columns
from tests.compare import collect_sorted_rows
from tests.trials import write_tables

HEADER = ",".join(get_required_columns())


def parse_files(folder: str) -> list[tuple[int, list[str], list[list[str]]]]:
    files = []
    for file in (
        pq.read_table(f"{folder}/sheet_files.parquet").sort_by("file_id").to_pylist()
    ):
        text = (file["csv_text"] or "").removeprefix("\N{BYTE ORDER MARK}")
        header, *records = [
            line for line in csv.reader(io.StringIO(text, newline="")) if line
        ] or [[]]
        files.append((file["file_id"], header, records))
    return files


def read_valid_records(folder: str) -> list[tuple[int, int, dict[str, str]]]:
    return [
        (
            file_id,
            row_number,
            {
                name: field
                for name, field in zip(header, record)
                if field not in ("", *MISSING_TOKENS)
            },
        )
        for file_id, header, records in parse_files(folder)
        for row_number, record in enumerate(records, start=1)
        if set(get_required_columns()) <= set(header) and len(record) <= len(header)
    ]


def test_scan_matches_columns_by_name(trial_run):
    session, folder = trial_run
    records = read_valid_records(folder)
    expected = [
        (file_id, row_number, *map(fields.get, get_sheet_columns()))
        for file_id, row_number, fields in records
    ]
    assert collect_sorted_rows(sheets.sheet_file_scan(session, folder)) == expected


def test_header_check_reports_all_schema_mismatches(trial_run):
    session, folder = trial_run
    expected = [
        (
            file_id,
            sorted(set(get_required_columns()) - set(header)),
            sorted(set(OPTIONAL_COLUMNS) - set(header)),
            sorted(set(header) - set(get_sheet_columns())),
            not set(get_required_columns()) <= set(header),
            len(records),
            sum(len(record) > len(header) for record in records),
        )
        for file_id, header, records in parse_files(folder)
    ]
    assert collect_sorted_rows(sheets.sheet_header_check(session, folder)) == expected
