"""Audit history of cell counts (SCD Type 2): every version of each count with its validity interval."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cohortspark.functions.sql_text import columns
from cohortspark.operators.bundles import join_bundled
from cohortspark.operators.deduplicate import last_per_key
from cohortspark.operators.joins import join_many_to_one
from cohortspark.operators.ordered import SortedGroups, number_rows
from cohortspark.operators.sieve import split_by_candidate_keys
from cohortspark.plans.normalise import COUNT_KEY
from cohortspark.plans.readings import resolve_readings
from cohortspark.scratch import materialize
from cohortspark.sources.tables import TrialTables


def build_count_history(tables: TrialTables, readings: DataFrame) -> DataFrame:
    """Build one row per sample, population and interval of constant value, numbered by ``version_no``.

    At any point in time, the effective count is the valid reading with the highest ``feed_id`` received so far,
    falling back to the stored count. A stored count is version 1, with null ``valid_from`` and ``feed_id``; the
    current version has a null ``valid_to``. Only counts with readings are sorted, and the number of readings per
    count is unbounded.
    """
    effective_readings = _get_effective_readings(tables, readings)
    candidates, unaffected = split_by_candidate_keys(
        tables["cell_counts"], effective_readings, "sample_id"
    )
    changes = _detect_value_changes(effective_readings, candidates)
    end_times = changes.selectExpr(
        *COUNT_KEY, "change_no - 1 AS change_no", "received_at AS valid_to"
    )
    stored_exprs = ["*", "0L AS change_no", "true AS is_stored"]
    versions = changes.unionByName(
        candidates.selectExpr(*stored_exprs), allowMissingColumns=True
    )
    sample_codes = tables["samples"].select("sample_id", "sample_code")
    revised = versions.join(end_times, [*COUNT_KEY, "change_no"], "left").join(
        sample_codes, "sample_id"
    )
    unrevised = join_bundled(
        unaffected, sample_codes, "sample_id", ["population_id", "count"]
    ).selectExpr(*stored_exprs)
    return tables.with_names(
        revised.unionByName(unrevised, allowMissingColumns=True), "population"
    ).selectExpr(
        "sample_code AS sample",
        "population",
        "change_no + int(is_stored) AS version_no",
        "count",
        "received_at AS valid_from",
        "valid_to",
        "feed_id",
    )


def get_counts_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot (``sample``, ``population``, ``count``) of :func:`build_count_history` output."""
    has_started = col("valid_from").isNull() | (col("valid_from") <= as_of)
    has_not_ended = col("valid_to").isNull() | (col("valid_to") > as_of)
    return history.filter(has_started & has_not_ended).select(
        "sample", "population", "count"
    )


def _get_effective_readings(tables: TrialTables, readings: DataFrame) -> DataFrame:
    """Return the valid readings not already superseded on arrival, with a sequence number (``turn``) per count key."""
    valid_readings = resolve_readings(readings, tables, keep_repeats=True).filter(
        "reason IS NULL"
    )
    dedup_keys = [*COUNT_KEY, "received_at"]
    deduplicated = last_per_key(
        valid_readings.select(*dedup_keys, "count", "feed_id"), dedup_keys, "feed_id"
    )
    timestamped = deduplicated.select("*", *columns(moment="unix_micros(received_at)"))
    with_max_feed = (
        SortedGroups.of(timestamped, COUNT_KEY, ["moment"])
        .running("min", inverted="~feed_id")
        .frame()
    )
    effective_readings = with_max_feed.filter("inverted_so_far = ~feed_id").select(
        *deduplicated.columns
    )
    return materialize(
        number_rows(effective_readings, COUNT_KEY, ["feed_id"], "turn"), compact=True
    )


def _detect_value_changes(
    effective_readings: DataFrame, cell_counts: DataFrame
) -> DataFrame:
    """Return the readings that differ from the previous value, numbered by ``change_no`` starting at 1."""
    previous = effective_readings.selectExpr(
        *COUNT_KEY, "turn + 1 AS turn", "count AS count_before"
    )
    with_previous = effective_readings.join(previous, [*COUNT_KEY, "turn"], "left")
    stored_counts = cell_counts.withColumnRenamed("count", "stored_count")
    with_previous = join_many_to_one(
        with_previous, stored_counts, COUNT_KEY, "left", spread_by="turn"
    )
    changes = with_previous.filter("NOT count <=> coalesce(count_before, stored_count)")
    changes = changes.selectExpr(
        *COUNT_KEY,
        "received_at",
        "count",
        "feed_id",
        "stored_count IS NOT NULL AS is_stored"
    )
    return materialize(
        number_rows(changes, COUNT_KEY, ["feed_id"], "change_no"), compact=True
    )
