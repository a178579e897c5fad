"""Streaming jobs that update the stored cell counts or check readings against them."""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cohortspark.functions.arithmetic import percent_of_total
from cohortspark.functions.sql_text import columns
from cohortspark.operators.deduplicate import last_per_key
from cohortspark.operators.false_discovery import benjamini_hochberg
from cohortspark.operators.joins import join_many_to_one
from cohortspark.operators.quantiles import exact_quantiles, outlier_side
from cohortspark.plans.cohorts import DEFAULT_COHORT, Cohort, get_samples_with_outcome
from cohortspark.plans.comparisons import TEST_COLUMNS, compare_arms
from cohortspark.plans.frequencies import get_sample_counts, shares
from cohortspark.plans.normalise import COUNT_KEY, upsert_counts
from cohortspark.plans.readings import latest_readings, newer_readings, resolve_readings
from cohortspark.scratch import MaterializedResult, materialize_with_count
from cohortspark.session import run_concurrently, get_rows_per_task
from cohortspark.sources.store import Buckets, Transaction, Snapshot, Store
from cohortspark.sources.tables import TrialTables
from cohortspark.streaming.sink import IncrementalTable, StreamJob

CORRECTIONS = IncrementalTable(
    "corrections", partial(last_per_key, keys=COUNT_KEY, order="feed_id")
)
REJECTED = IncrementalTable("set_aside", lambda df: df.distinct())
ALERTS = IncrementalTable("alerts")

_INITIAL_COUNTS = "starting_counts"
_PANEL_PARTITIONS_PER_TASK = 16
_MAX_PANEL_PARTITIONS = 2**16


def _initialize_table(
    store: Store, name: str, build_df: Callable[[], DataFrame]
) -> None:
    """Write a table's initial contents, unless a previous run has already created it."""
    if name not in store.snapshot().tables:
        with store.change() as txn:
            txn.write(name, build_df())


def current_counts(snapshot: Snapshot) -> DataFrame:
    """Return the initial counts with all corrections from :func:`apply_readings` upserted."""
    counts = snapshot.read(_INITIAL_COUNTS)
    return (
        upsert_counts(counts, CORRECTIONS.read(snapshot))
        if CORRECTIONS.name in snapshot.tables
        else counts
    )


def apply_readings(readings: DataFrame, tables: TrialTables, store: Store) -> StreamJob:
    """Upsert readings into a copy of the stored counts, keeping the latest by ``feed_id`` regardless of arrival order.

    Read the result with :func:`current_counts`. Invalid readings are written to ``REJECTED`` with a reason.
    """
    _initialize_table(store, _INITIAL_COUNTS, lambda: tables["cell_counts"])

    def apply_batch(batch: DataFrame, txn: Transaction) -> None:
        resolved = resolve_readings(batch, tables)
        rejected = resolved.filter("reason IS NOT NULL").select(
            *batch.columns, "reason"
        )
        upsert = partial(CORRECTIONS.add, txn, latest_readings(resolved))
        run_concurrently(
            batch.sparkSession, [upsert, partial(REJECTED.add, txn, rejected)]
        )

    return StreamJob(readings, store, apply_batch)


def monitor_responders(
    readings: DataFrame,
    tables: TrialTables,
    store: Store,
    cohort: Cohort = DEFAULT_COHORT,
) -> StreamJob:
    """Keep ``responder_stats`` up to date as readings arrive.

    The job stores the cohort's population percentages and recomputes them only for samples that a batch corrects.
    A correction also changes the ranks of other samples, so the statistical test is rerun. Batches without
    corrections skip the test once the statistics exist.
    """
    cohort_samples = get_samples_with_outcome(tables, cohort).withColumnRenamed(
        "sample", "sample_code"
    )
    _initialize_table(
        store,
        "cohort",
        lambda: cohort_samples.select(
            "sample_id", "sample_code", "sample_type_id", "response"
        ),
    )
    tables = tables.replacing(samples=store.snapshot().read("cohort"))

    def with_percentages(counts: DataFrame) -> DataFrame:
        labelled = get_sample_counts(
            tables.replacing(cell_counts=counts),
            tables["samples"].select("sample_id", "response"),
        )
        return labelled.select(
            "*",
            *columns(
                percentage=percent_of_total(
                    "count", "sum(count) OVER (PARTITION BY sample_id)"
                )
            ),
        )

    counts = tables["cell_counts"].selectExpr("*", "bigint(NULL) AS feed_id")
    _initialize_table(store, "shares", lambda: with_percentages(counts))

    def apply_batch(batch: DataFrame, txn: Transaction) -> None:
        stored_shares = txn.before.read("shares")
        updates, n_updates = materialize_with_count(
            latest_readings(resolve_readings(batch, tables))
        )
        if n_updates:
            updates, n_updates = materialize_with_count(
                newer_readings(updates, stored_shares.filter("feed_id IS NOT NULL"))
            )
        if n_updates:
            affected, unaffected = (
                stored_shares.join(updates, "sample_id", how)
                for how in ("left_semi", "left_anti")
            )
            corrected = with_percentages(
                upsert_counts(affected.select(counts.columns), updates)
            )
            txn.write("shares", unaffected.unionByName(corrected))
        if n_updates or "responder_stats" not in txn.tables:
            current = txn.preview().read("shares")
            test_results = tables.with_names(
                compare_arms(
                    MaterializedResult(current, current.count()), ["population_id"]
                ),
                "population",
            )
            adjusted = benjamini_hochberg(
                test_results.select("population", *TEST_COLUMNS), small_families=True
            )
            txn.write("responder_stats", adjusted)

    return StreamJob(readings, store, apply_batch)


def alert_on_outliers(
    readings: DataFrame, tables: TrialTables, store: Store
) -> StreamJob:
    """Append to ``alerts`` each reading whose percentage of its sample would fall outside the Tukey fences.

    The fences are computed from the stored percentages for the same sample type and population. Each reading is
    evaluated independently against the stored tables and alerts at most once, even if redelivered. Sample panels are
    written once, bucketed by a hash of the sample code, so a batch reads only the buckets it needs.
    """
    fence_keys = ["sample_type_id", "population_id"]
    shares_with_type = shares(
        tables, tables.with_names(tables["samples"], "sample_type")
    )
    _initialize_table(
        store,
        "fences",
        lambda: exact_quantiles(
            shares_with_type, fence_keys, "percentage", {"q1": 0.25, "q3": 0.75}
        ),
    )
    bucket_expr, panels = _partition_panels(tables, store)

    def apply_batch(batch: DataFrame, txn: Transaction) -> None:
        bucket_ids, min_feed_id, max_feed_id = batch.selectExpr(
            f"collect_set({bucket_expr})", "min(feed_id)", "max(feed_id)"
        ).first()
        valid_readings = batch.filter("count >= 0").join(
            tables["cell_populations"], "population_name"
        )
        pruned_panels = panels.filter(
            f"part IN ({', '.join(map(str, bucket_ids or [-1]))})"
        )
        enriched = join_many_to_one(
            valid_readings, pruned_panels, ["sample_code"], spread_by="feed_id"
        )
        new_total = "coalesce(total, 0) - coalesce(try_element_at(stored, population_id), 0) + count"
        alerts = (
            join_many_to_one(
                enriched, txn.before.read("fences"), fence_keys, spread_by="feed_id"
            )
            .selectExpr("*", f"{percent_of_total('count', new_total)} AS percentage")
            .selectExpr(
                "feed_id",
                "sample_code AS sample",
                "population_name AS population",
                "percentage",
                f"{outlier_side('percentage')} AS side",
            )
            .filter("side IS NOT NULL")
            .distinct()
        )
        if ALERTS.name in txn.tables:
            existing_alerts = ALERTS.read(txn.before).filter(
                col("feed_id").between(min_feed_id, max_feed_id)
            )
            alerts = alerts.join(existing_alerts, "feed_id", "left_anti")
        ALERTS.add(txn, alerts)

    return StreamJob(readings, store, apply_batch)


def _partition_panels(tables: TrialTables, store: Store) -> tuple[str, DataFrame]:
    """Return the SQL expression for a sample code's bucket and the ``panels`` table, creating it if needed.

    The table holds each sample's bucket (``part``), code, type, ``total`` and map of ``stored`` counts.
    """

    def build_bucket_expr(n_buckets: int) -> str:
        return f"int(pmod(xxhash64(sample_code), {n_buckets}))"

    if "panels" not in store.snapshot().tables:
        n_tasks = max(tables["samples"].count(), 1) / get_rows_per_task(store.spark)
        n_buckets = min(
            math.ceil(_PANEL_PARTITIONS_PER_TASK * n_tasks), _MAX_PANEL_PARTITIONS
        )
        count_map_expr = "map_from_entries(collect_list(struct(population_id, count)))"
        counts = (
            tables["cell_counts"]
            .groupBy("sample_id")
            .agg(*columns(total="sum(count)", stored=count_map_expr))
        )
        samples = tables["samples"].select(
            "sample_id",
            "sample_code",
            "sample_type_id",
            *columns(part=build_bucket_expr(n_buckets)),
        )
        with store.change() as txn:
            txn.buckets["panels"], txn.marks["panel_parts"] = (
                Buckets("part", n_buckets),
                n_buckets,
            )
            txn.write("panels", samples.join(counts, "sample_id", "left"))
    snapshot = store.snapshot()
    return build_bucket_expr(snapshot.marks["panel_parts"]), snapshot.read("panels")
