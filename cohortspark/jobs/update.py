"""Incremental update job: apply a batch of sheet rows, readings and withdrawals to the warehouse."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from cohortspark.functions.sql_text import columns
from cohortspark.jobs.maintenance import (
    WITHDRAWN_CODES,
    all_withdrawn_codes,
    without_withdrawn,
)
from cohortspark.operators.bundles import join_bundled
from cohortspark.operators.joins import union_all
from cohortspark.operators.sieve import split_by_candidate_keys
from cohortspark.plans.normalise import COUNT_KEY, NormalisedSheet, upsert_counts
from cohortspark.plans.readings import latest_readings, newer_readings, resolve_readings
from cohortspark.plans.sheet import ValidatedSheet
from cohortspark.schema import CORE_PANEL, Panel
from cohortspark.scratch import materialize, short_lived_scratch
from cohortspark.sources.store import Snapshot, Store
from cohortspark.sources.tables import TrialTables

_LAST_RUN = "last_run"
_ORIGINS = "count_origins"


class Deliveries(NamedTuple):
    """Input data for one incremental run."""

    sheet: DataFrame
    readings: DataFrame
    withdrawals: DataFrame


def update_warehouse(
    warehouse: Store, batch: Deliveries, run_no: int, panel: Panel = CORE_PANEL
) -> Snapshot:
    """Merge the sheet, apply the readings, then delete withdrawn samples, all in one atomic commit.

    A reading is upserted unless an equal or higher ``feed_id`` was ever applied to its count. Withdrawals are recorded
    in ``withdrawn_codes``, so redelivered samples stay deleted. Rejected sheet rows are appended to ``quarantine``
    and invalid readings to ``quarantined_readings``. Run numbers increase from 1. The job is idempotent: an
    already committed run is a no-op, so a scheduler can safely retry.
    """
    snapshot = warehouse.snapshot()
    existing = TrialTables.from_snapshot(snapshot)
    spark = warehouse.spark
    if run_no <= snapshot.marks.get(_LAST_RUN, 0):
        return snapshot

    with short_lived_scratch(spark), warehouse.change() as txn:
        validated = ValidatedSheet(batch.sheet, panel)
        sheet = NormalisedSheet(validated.accepted, existing, panel)
        tables = sheet.tables()
        samples = existing["samples"].select(*sheet.new_samples.columns)
        tables["samples"] = samples.unionByName(
            materialize(sheet.new_samples, compact=True)
        )
        merged = existing.replacing(**tables)

        resolved = materialize(
            resolve_readings(batch.readings, merged, keep_repeats=True), compact=True
        )
        counts = _merge_counts(
            _read_count_lineage(snapshot), sheet, latest_readings(resolved), run_no
        )

        withdrawn = all_withdrawn_codes(txn, batch.withdrawals)
        tables |= {
            **without_withdrawn(merged.replacing(cell_counts=counts), withdrawn),
            WITHDRAWN_CODES: withdrawn,
        }
        invalid_readings = (
            resolved.filter("reason IS NOT NULL")
            .distinct()
            .select(*batch.readings.columns, "reason")
        )
        quarantine_tables = {
            "quarantine": validated.quarantine,
            "quarantined_readings": invalid_readings,
        }
        txn.write_all(
            tables
            | {
                name: txn.with_earlier(name, df)
                for name, df in quarantine_tables.items()
            }
        )
        txn.narrow("cell_counts", [*COUNT_KEY, "count"], whole=_ORIGINS)
        txn.marks[_LAST_RUN] = run_no
    TrialTables.from_snapshot(txn.preview()).create_views()
    return txn.preview()


def read_counts_with_lineage(snapshot: Snapshot) -> DataFrame:
    """Return counts with the ``source`` (sheet or feed) and ``run_no`` of their last update, or else stored and 0."""
    tables = TrialTables.from_snapshot(snapshot)
    counts = _read_count_lineage(snapshot).drop("feed_id")
    codes = tables["samples"].select("sample_id", "sample_code")
    enriched = tables.with_names(
        join_bundled(counts, codes, "sample_id", ["population_id", "count"]),
        "population",
    )
    return enriched.selectExpr(
        "sample_code AS sample", "population", "count", "source", "run_no"
    )


def _read_count_lineage(snapshot: Snapshot) -> DataFrame:
    """Return counts with the ``source`` and ``run_no`` of their last update and the highest ``feed_id`` ever applied.

    Update runs store lineage with the counts, so a join is needed only if another job has since overwritten them.
    """
    counts = snapshot.read("cell_counts")
    if _ORIGINS not in snapshot.tables:
        return counts.select(
            "*", *columns(source="'stored'", run_no="0L", feed_id="bigint(NULL)")
        )
    lineage = snapshot.read(_ORIGINS)
    if snapshot.paths(_ORIGINS) == snapshot.paths("cell_counts"):
        return lineage
    update_lineage = lineage.filter("run_no > 0").drop("count")
    return counts.join(update_lineage, COUNT_KEY, "left").fillna(
        {"source": "stored", "run_no": 0}
    )


def _merge_counts(
    existing: DataFrame, sheet: NormalisedSheet, readings: DataFrame, run_no: int
) -> DataFrame:
    """Upsert sheet and feed counts with lineage. Only counts of corrected or redelivered samples are shuffled."""
    applied = existing.filter("feed_id IS NOT NULL")
    new_readings = materialize(newer_readings(readings, applied), compact=True)
    common_cols = [*COUNT_KEY, "count", f"{run_no:d}L AS run_no"]
    sheet_counts = sheet.sheet_counts.selectExpr(
        *common_cols, "'sheet' AS source", "bigint(NULL) AS feed_id"
    )
    to_merge, to_insert = split_by_candidate_keys(
        sheet_counts,
        sheet.restated_samples.union(new_readings.select("sample_id")),
        "sample_id",
    )
    merge_inputs = [
        split_by_candidate_keys(
            applied, sheet.restated_samples, "sample_id"
        ).candidates.selectExpr("*", "0 AS step"),
        to_merge.selectExpr("*", "1 AS step"),
        new_readings.selectExpr(
            *common_cols, "'feed' AS source", "feed_id", "2 AS step"
        ),
    ]
    agg_exprs = columns(
        count="max_by(count, step)",
        source="max_by(source, step)",
        run_no="max(run_no)",
        feed_id="max(feed_id)",
    )
    updates = materialize(
        union_all(merge_inputs).groupBy(*COUNT_KEY).agg(*agg_exprs), compact=True
    )
    return upsert_counts(existing, updates).unionByName(to_insert)
