"""Load sample sheets and generate reports."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cohortspark.errors import TrialDataError
from cohortspark.jobs import reports
from cohortspark.jobs.load import load_folder, load_sheet
from cohortspark.jobs.maintenance import withdraw_samples
from cohortspark.jobs.trial import run_trial
from cohortspark.jobs.update import Deliveries, update_warehouse
from cohortspark.operators.false_discovery import DEFAULT_ALPHA
from cohortspark.plans.cohorts import DEFAULT_COHORT, Cohort
from cohortspark.queries import discover_queries
from cohortspark.session import build_session
from cohortspark.sources.sheet_csv import read_sheet
from cohortspark.sources.store import Store
from cohortspark.sources.tables import TrialTables, read_table

_MAX_DISPLAY_ROWS = 100

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | list[str]]
"""A command returns either a DataFrame to preview or a list of paths to print."""


def _read_input_sheet(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.input.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(options.input)
    return read_sheet(spark, options.input)


def _build_cohort(options: argparse.Namespace) -> Cohort:
    return Cohort(
        **{field.name: getattr(options, field.name) for field in fields(Cohort)}
    )


def _stored(spark: SparkSession, options: argparse.Namespace) -> TrialTables:
    return TrialTables.open(spark, options.warehouse)


def _build_load_options(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, Any]:
    merge_target = _stored(spark, options) if options.merge else None
    return {
        "onto": merge_target,
        "strict": options.strict,
        "n_buckets": options.buckets,
    }


def run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load a sheet and write all standard reports."""
    stores = Store(spark, options.warehouse), Store(spark, options.output)
    sheet = _read_input_sheet(spark, options)
    cohort = _build_cohort(options)
    return run_trial(
        sheet, *stores, cohort, options.alpha, **_build_load_options(spark, options)
    ).comparison


def load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load one sheet into the warehouse."""
    warehouse = Store(spark, options.warehouse)
    return load_sheet(
        _read_input_sheet(spark, options),
        warehouse,
        **_build_load_options(spark, options),
    ).summary()


def load_files(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load a folder of CSV files with differing headers into the warehouse."""
    return load_folder(
        options.input,
        Store(spark, options.warehouse),
        **_build_load_options(spark, options),
    ).summary()


def withdraw(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Delete the samples listed in a Parquet table's sample_code column from the warehouse."""
    warehouse = Store(spark, options.warehouse)
    tables = TrialTables.from_snapshot(warehouse.snapshot())
    remaining = withdraw_samples(tables, spark.read.parquet(options.input), warehouse)
    return remaining.row_counts("samples", "cell_counts")


def update(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Apply an incremental batch from a folder of sample_sheet, count_feed and withdrawals Parquet tables."""
    batch_tables = (
        read_table(spark, options.input, name)
        for name in ("sample_sheet", "count_feed", "withdrawals")
    )
    updated = update_warehouse(
        Store(spark, options.warehouse), Deliveries(*batch_tables), options.run_no
    )
    return updated.row_counts(*sorted(updated.tables))


def frequencies(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the percentage of each cell population per sample."""
    return reports.report_frequencies(
        _stored(spark, options), Store(spark, options.output)
    )


def compare(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compare responders with non-responders, and write the test results and box plot statistics."""
    output_store = Store(spark, options.output)
    return reports.report_responders(
        _stored(spark, options), output_store, _build_cohort(options), options.alpha
    )


def baseline(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write a cohort's baseline sample count and breakdowns."""
    return reports.report_baseline(
        _stored(spark, options), Store(spark, options.output), _build_cohort(options)
    )


def export(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Export the warehouse as a sample sheet."""
    return reports.export_sheet(_stored(spark, options), Store(spark, options.output))


def dashboard(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Publish the tables for the results dashboard."""
    output_store = Store(spark, options.output)
    snapshot = reports.publish_dashboard(
        _stored(spark, options), output_store, _build_cohort(options), options.alpha
    )
    return snapshot.row_counts(*sorted(snapshot.tables))


def deliver(spark: SparkSession, options: argparse.Namespace) -> list[str]:
    """Export population_freq.csv and responder_stats.csv to fixed paths in the output folder."""
    return reports.export_reports(
        _stored(spark, options), options.output, _build_cohort(options), options.alpha
    )


def sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame | list[str]:
    """Run Spark SQL against the warehouse. With --output, export the full result to that path as CSV."""
    tables = _stored(spark, options)
    params = dict(options.bind) or options.value
    if options.output:
        return [reports.export_query(tables, options.text, params, options.output)]
    return tables.sql(options.text, params)


def path(spark: SparkSession, options: argparse.Namespace) -> list[str]:
    """Print the current data paths of a table or report."""
    return Store(spark, options.store).snapshot().paths(options.table)


def query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a named query and publish its result as a Parquet table with the same name."""
    with Store(spark, options.output).change() as txn:
        txn.write(
            options.name, discover_queries()[options.name](spark, options.warehouse)
        )
    return txn.preview().read(options.name)


def _value(text: str) -> Any:
    """Parse a JSON number or quoted string. Return any other input, such as ``007``, unchanged."""
    try:
        value = json.loads(text, parse_constant=str)
    except ValueError:
        return text
    return value if type(value) in (int, float, str) else text


def _named_value(text: str) -> tuple[str, Any]:
    name, value = text.split("=", 1)
    return name, _value(value)


def _build_parser() -> argparse.ArgumentParser:
    common_args = {
        "input": {"help": "the file or folder to read"},
        "text": {"help": "a statement, with :name or ? for each value to bind"},
        "store": {"help": "a warehouse or a folder that was published to"},
        "table": {"help": "the name of a table or report in it"},
        "name": {
            "choices": sorted(discover_queries()),
            "metavar": "name",
            "help": "one of %(choices)s",
        },
        "--warehouse": {"required": True, "help": "the folder of the stored tables"},
        "--output": {"required": True, "help": "the folder to publish to"},
        "--merge": {
            "action": "store_true",
            "help": "add to the stored tables instead of replacing them",
        },
        "--strict": {
            "action": "store_true",
            "help": "refuse the whole input if a row breaks a rule",
        },
        "--buckets": {
            "type": int,
            "help": "bucket samples and counts by sample, to spare analyses a shuffle",
        },
        "--run-no": {
            "type": int,
            "required": True,
            "help": "the period's number; a repeated one is skipped",
        },
        "--alpha": {
            "type": float,
            "default": DEFAULT_ALPHA,
            "help": "false discovery rate (%(default)s)",
        },
    }
    cohort_args = {
        f"--{name.replace('_', '-')}": {
            "type": type(value),
            "default": value,
            "help": "default: %(default)s",
        }
        for name, value in asdict(DEFAULT_COHORT).items()
    }
    load_args = ["input", "--merge", "--strict", "--buckets"]
    args_by_command: dict[Command, list[str]] = {
        run: [*load_args, "--output", *cohort_args, "--alpha"],
        load: load_args,
        load_files: load_args,
        withdraw: ["input"],
        update: ["input", "--run-no"],
        frequencies: ["--output"],
        compare: ["--output", *cohort_args, "--alpha"],
        baseline: ["--output", *cohort_args],
        export: ["--output"],
        dashboard: ["--output", *cohort_args, "--alpha"],
        deliver: ["--output", *cohort_args, "--alpha"],
        sql: ["text"],
        query: ["name", "--output"],
        path: ["store", "table"],
    }
    parser = argparse.ArgumentParser(prog="cohortspark", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arg_names in args_by_command.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in arg_names if command is path else ["--warehouse", *arg_names]:
            subparser.add_argument(name, **(common_args | cohort_args)[name])

    subparsers.choices["sql"].add_argument(
        "--output", help="the path to export the whole result to"
    )
    bind_group = subparsers.choices["sql"].add_mutually_exclusive_group()
    bind_group.add_argument(
        "--bind", action="append", default=[], type=_named_value, metavar="NAME=VALUE"
    )
    bind_group.add_argument(
        "--value",
        action="append",
        default=[],
        type=_value,
        help="the value of the next ?",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print a preview of its result and its output paths, and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("cohortspark").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        result = options.command(spark, options)
    except TrialDataError as error:
        print(error, file=sys.stderr)
        return 1
    if isinstance(result, list):
        print(*result, sep="\n")
        return 0
    result.show(_MAX_DISPLAY_ROWS, truncate=60)
    if vars(options).get("output"):
        snapshot = Store(spark, options.output).snapshot()
        for name in snapshot.tables:
            print(f"{name}: {' '.join(snapshot.paths(name))}")
    return 0
