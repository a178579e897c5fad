"""End-to-end pipeline from a raw sample sheet to the reports."""

from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from cohortspark.jobs.load import Load, load_sheet
from cohortspark.jobs.reports import (
    report_baseline,
    report_frequencies,
    report_responders,
)
from cohortspark.operators.false_discovery import DEFAULT_ALPHA
from cohortspark.plans.cohorts import DEFAULT_COHORT, Cohort
from cohortspark.sources.store import Store


class TrialResults(NamedTuple):
    """Results of the four pipeline stages."""

    load: Load
    frequencies: DataFrame
    comparison: DataFrame
    baseline: DataFrame


def run_trial(
    sheet: DataFrame,
    warehouse: Store,
    report_store: Store,
    cohort: Cohort = DEFAULT_COHORT,
    alpha: float = DEFAULT_ALPHA,
    **load_options: Any,
) -> TrialResults:
    """Load the sheet, then report frequencies, the responder comparison and the baseline subsets.

    If a stage fails, later stages do not run. Each stage commits atomically, so a failed run is safe to
    retry. ``load_options`` are passed to :func:`cohortspark.jobs.load.load_sheet`.
    """
    load_result = load_sheet(sheet, warehouse, **load_options)
    tables = load_result.tables
    frequencies = report_frequencies(tables, report_store)
    comparison = report_responders(tables, report_store, cohort, alpha)
    return TrialResults(
        load_result,
        frequencies,
        comparison,
        report_baseline(tables, report_store, cohort),
    )
