"""Reporting jobs. Reports are written as CSV with a header and replace the previous run's output."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from cohortspark.functions.sql_text import literal
from cohortspark.operators.false_discovery import DEFAULT_ALPHA
from cohortspark.operators.joins import union_all
from cohortspark.plans.baseline import (
    DEFAULT_STRATUM,
    Stratum,
    get_unordered_baseline_samples,
    get_baseline_samples,
    compute_breakdowns,
    count_samples,
    compute_mean_count,
)
from cohortspark.plans.cohorts import DEFAULT_COHORT, Cohort
from cohortspark.plans.comparisons import (
    BOX_PLOT_GROUP_COLUMNS,
    compare_populations,
    compare_with_box_plots,
    get_significant_populations,
)
from cohortspark.plans.frequencies import (
    cohort_shares,
    compute_panel_frequencies,
    compute_population_frequencies,
    build_sample_panels,
    build_wide_sheet,
)
from cohortspark.scratch import materialize
from cohortspark.session import run_concurrently
from cohortspark.sources.export import export_csv
from cohortspark.sources.store import Snapshot, Store
from cohortspark.sources.tables import TrialTables

logger = logging.getLogger(__name__)


def _publish_csv(report_store: Store, tables: Mapping[str, DataFrame]) -> None:
    with report_store.change() as txn:
        txn.write_all(tables, "csv")


def _capitalize_u_column(comparison: DataFrame) -> DataFrame:
    return comparison.withColumnRenamed("u", "U")


def report_frequencies(tables: TrialTables, report_store: Store) -> DataFrame:
    """Write ``population_freq``, the percentage of each population per sample, and return its rows unsorted."""
    panels = materialize(build_sample_panels(tables), compact=True)
    _publish_csv(
        report_store,
        {
            "population_freq": compute_panel_frequencies(
                tables, panels.orderBy("sample")
            )
        },
    )
    return compute_panel_frequencies(tables, panels)


def _build_responder_tables(
    tables: TrialTables, cohort: Cohort, alpha: float
) -> dict[str, DataFrame]:
    """Build the comparison and box plot tables, filtering the counts to the cohort only once."""
    comparison, box_plots = compare_with_box_plots(cohort_shares(tables, cohort), alpha)
    box_summary = (
        box_plots.summary().coalesce(1).orderBy("sort_order", *BOX_PLOT_GROUP_COLUMNS)
    )
    return {
        "responder_stats": comparison,
        "significant_populations": get_significant_populations(comparison),
        "box_summary": box_summary.drop("sort_order"),
        "box_outliers": box_plots.outliers().drop("sort_order"),
    }


def report_responders(
    tables: TrialTables,
    report_store: Store,
    cohort: Cohort = DEFAULT_COHORT,
    alpha: float = DEFAULT_ALPHA,
) -> DataFrame:
    """Compare responders with non-responders in one cohort, and return the comparison.

    Writes ``responder_stats``, ``significant_populations``, ``box_summary`` and ``box_outliers``.
    """
    results = _build_responder_tables(tables, cohort, alpha)
    comparison = results["responder_stats"]
    _publish_csv(
        report_store, {**results, "responder_stats": _capitalize_u_column(comparison)}
    )
    significant = [
        row.population
        for row in report_store.snapshot().read("significant_populations").collect()
    ]
    logger.info(
        "Significant at a false discovery rate of %s: %s", alpha, significant or "none"
    )
    return comparison


def report_baseline(
    tables: TrialTables,
    report_store: Store,
    cohort: Cohort = DEFAULT_COHORT,
    stratum: Stratum = DEFAULT_STRATUM,
) -> DataFrame:
    """Write and return ``baseline_subsets``: a cohort's baseline size and breakdowns, and a stratum's mean count.

    The columns are section, label, n and avg_count. Rows are sorted by section and label, nulls first.
    """
    baseline = materialize(get_unordered_baseline_samples(tables, cohort))
    counts = {
        "baseline_size": count_samples(baseline).selectExpr("'all'", "n_samples"),
        **compute_breakdowns(baseline),
    }
    sections = [
        df.toDF("label", "n").selectExpr(
            f"'{name}' AS section", "label", "n", "double(NULL) AS avg_count"
        )
        for name, df in counts.items()
    ]
    stratum_mean = compute_mean_count(tables, stratum).selectExpr(
        "'stratum_mean' AS section",
        f"{literal(stratum.population)} AS label",
        "bigint(NULL) AS n",
        "avg_count",
    )
    report = materialize(union_all([*sections, stratum_mean])).orderBy(
        "section", "label"
    )
    _publish_csv(report_store, {"baseline_subsets": report})
    return report


def export_reports(
    tables: TrialTables,
    folder: str,
    cohort: Cohort = DEFAULT_COHORT,
    alpha: float = DEFAULT_ALPHA,
) -> list[str]:
    """Export the current ``population_freq.csv`` and ``responder_stats.csv`` to a folder and return their URIs.

    The paths are fixed, so downstream tools can find them without a manifest. See :func:`export_csv`.
    """
    report_builders = {
        "population_freq": lambda: compute_population_frequencies(tables),
        "responder_stats": lambda: _capitalize_u_column(
            compare_populations(cohort_shares(tables, cohort), alpha)
        ),
    }
    results = zip(
        report_builders,
        run_concurrently(tables.spark, report_builders.values()),
        strict=True,
    )
    return run_concurrently(
        tables.spark,
        [partial(export_csv, df, f"{folder}/{name}.csv") for name, df in results],
    )


def export_query(
    tables: TrialTables,
    query: str,
    params: Mapping[str, Any] | Sequence[Any],
    path: str,
) -> str:
    """Export the full result of :meth:`TrialTables.sql` to a fixed path as CSV and return its URI."""
    return export_csv(tables.sql(query, params), path)


def export_sheet(tables: TrialTables, report_store: Store) -> DataFrame:
    """Write and return ``sample_sheet``: the stored tables in the wide format that the load job reads."""
    sheet = materialize(build_wide_sheet(tables))
    _publish_csv(report_store, {"sample_sheet": sheet})
    return sheet


def publish_dashboard(
    tables: TrialTables,
    dashboard_store: Store,
    cohort: Cohort = DEFAULT_COHORT,
    alpha: float = DEFAULT_ALPHA,
) -> Snapshot:
    """Replace the store's contents with the nine Parquet tables used by the results dashboard."""
    tables = tables.replacing(**tables.all())
    frequencies, responder_tables, baseline = run_concurrently(
        tables.spark,
        [
            lambda: compute_population_frequencies(tables),
            lambda: _build_responder_tables(tables, cohort, alpha),
            lambda: get_baseline_samples(tables, cohort),
        ],
    )
    with dashboard_store.change(keep_tables=False) as txn:
        txn.write_all(
            {
                "population_freq": frequencies,
                **responder_tables,
                "baseline_cohort": baseline,
                **compute_breakdowns(baseline),
            }
        )
    return txn.preview()
