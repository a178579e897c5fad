"""Test the standard reports and the CLI on a sample sheet small enough to verify by hand."""

import csv
import logging
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pytest import approx

from cohortspark.cli import main
from cohortspark.errors import MissingInputError, OutputInUseError
from cohortspark.jobs.reports import (
    export_reports,
    publish_dashboard,
    report_baseline,
    report_frequencies,
    report_responders,
)
from cohortspark.sources.export import export_csv
from cohortspark.sources.store import Store
from cohortspark.sources.tables import TrialTables
from tests.compare import query_trial


def read_report_csv(store: Store, name: str) -> tuple[list[str], list[list[str]]]:
    return read_csv_folder(*store.snapshot().paths(name))


def read_csv_folder(folder: str) -> tuple[list[str], list[list[str]]]:
    """Return the header and records from a folder's CSV part files, read in filename order."""
    parts = []
    for path in sorted(Path(folder.removeprefix("file:")).glob("*.csv")):
        with path.open(newline="") as file:
            parts.append(list(csv.reader(file)))
    return parts[0][0], [record for part in parts for record in part[1:]]


def test_frequency_report_is_globally_sorted_and_preserves_unusual_codes(
    crowded, awkward_trial, tmp_path
):
    crowded.conf.set("spark.sql.adaptive.enabled", "false")
    report_store = Store(crowded, tmp_path)
    report_frequencies(TrialTables.open(crowded, awkward_trial), report_store)
    expected = query_trial(
        awkward_trial,
        """SELECT sample, population FROM counted JOIN cell_populations ON population = population_name
        ORDER BY sample, sort_order NULLS FIRST, population""",
    )
    _, records = read_report_csv(report_store, "population_freq")
    assert [
        [record[0], record[2]] for record in records
    ] == expected.to_numpy().tolist()


def test_failed_export_preserves_unrelated_files_and_previous_export(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("kept")
    for path in tmp_path, tmp_path / "notes.csv":
        with pytest.raises(OutputInUseError):
            export_csv(spark.range(1), path)
    export_path = export_csv(spark.range(1), tmp_path / "ids")
    with pytest.raises(PySparkException, match="planned failure"):
        export_csv(
            spark.range(1).filter("raise_error('planned failure') IS NULL"),
            tmp_path / "ids",
        )
    assert read_csv_folder(export_path) == (["id"], [["0"]]) and {
        path.name for path in tmp_path.iterdir()
    } == {"ids", "notes.csv"}


def test_missing_tables_error_suggests_loading_data(spark, tmp_path):
    missing_tables = TrialTables.open(spark, tmp_path)
    with pytest.raises(MissingInputError, match="Load the data first"):
        publish_dashboard(missing_tables, Store(spark, tmp_path))
    with pytest.raises(MissingInputError, match="Load the data first"):
        missing_tables.sql("SELECT 1")


@pytest.mark.usefixtures("spark")
def test_cli_end_to_end(hand_sheet_path, tmp_path, capsys):
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    output_args = ["--output", str(tmp_path / "reports")]
    assert main(["frequencies", *warehouse_args, *output_args]) == 1
    assert "Load the data first" in capsys.readouterr().err

    assert (
        main(["run", hand_sheet_path, *warehouse_args, *output_args, "--alpha", "0.5"])
        == 0
    )
    assert "responder_stats: file:" in capsys.readouterr().out
    assert (
        main(
            [
                "sql",
                "SELECT subject_code FROM subjects WHERE age = :age",
                "--bind",
                "age=61",
                *warehouse_args,
            ]
        )
        == 0
    )
    assert "sbj2" in capsys.readouterr().out
    assert main(["query", "stratum_mean", *warehouse_args, *output_args]) == 0
    assert "152.5" in capsys.readouterr().out

    statement = "SELECT id, typeof(?) AS a, ? AS b, ? AS c FROM range(150)"
    value_args = [arg for value in ("7", "007", '"7"') for arg in ("--value", value)]
    assert (
        main(
            [
                "sql",
                statement,
                *value_args,
                *warehouse_args,
                "--output",
                str(tmp_path / "result.csv"),
            ]
        )
        == 0
    )
    assert read_csv_folder(capsys.readouterr().out.strip())[1] == [
        [str(number), "int", "007", "7"] for number in range(150)
    ]
    assert main(["path", output_args[1], "population_freq"]) == 0
    assert len(read_csv_folder(capsys.readouterr().out.strip())[1]) == 37
