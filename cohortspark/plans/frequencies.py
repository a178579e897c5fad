"""Reshape cell counts for analysis: relative frequencies, wide-format tables and population pairs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, get

from cohortspark.functions.arithmetic import rounded_quotient, percent_of_total
from cohortspark.functions.sql_text import columns, identifier, literal, quote_literals
from cohortspark.operators.bundles import bundle
from cohortspark.operators.joins import (
    broadcast_limit,
    fits_broadcast,
    hot_key_predicate,
)
from cohortspark.operators.partitions import estimated_bytes
from cohortspark.operators.sieve import split_by_candidate_keys
from cohortspark.plans.cohorts import (
    DEFAULT_COHORT,
    Cohort,
    get_samples_with_outcome,
    get_samples,
    get_subjects,
    join_subjects,
)
from cohortspark.schema import CORE_PANEL, Panel, get_sheet_columns
from cohortspark.scratch import materialize
from cohortspark.session import get_rows_per_task
from cohortspark.sources.tables import TrialTables

# Below this multiple of the broadcast threshold, shuffling the counts is faster than building a pre-filter.
_WORTH_FILTERING = 10

COUNTS_PER_TASK = 500_000


def get_sample_counts(
    tables: TrialTables, samples: DataFrame, *, selective: bool = False
) -> DataFrame:
    """Join the given samples to their cell counts.

    Spark cannot estimate the selectivity of the sample filter in advance and would shuffle all counts. With
    ``selective``, the sample ids are materialized first to pre-filter a large counts table during the scan: with a
    broadcast semi-join if their measured size allows, or with an approximate key filter otherwise.
    """
    counts = tables["cell_counts"]
    if selective and 0 < _WORTH_FILTERING * broadcast_limit(
        tables.spark
    ) < estimated_bytes(counts):
        sample_ids = materialize(samples.select("sample_id"))
        if fits_broadcast(sample_ids):
            counts = counts.join(broadcast(sample_ids), "sample_id", "left_semi")
        else:
            counts = split_by_candidate_keys(counts, sample_ids, "sample_id").candidates
    return counts.join(samples, "sample_id")


def get_counts_with_totals(
    tables: TrialTables, samples: DataFrame, *, selective: bool = False
) -> DataFrame:
    """Return the samples' counts for known populations, with ``total_count`` and ``percentage``.

    The total also includes unknown populations. It uses a window partitioned by the join key, so the counts are
    scanned and shuffled only once. Each window partition holds a single sample's panel.
    """
    counts = get_sample_counts(tables, samples, selective=selective)
    with_totals = counts.selectExpr(
        "*", "sum(count) OVER (PARTITION BY sample_id) AS total_count"
    )
    populations = tables["cell_populations"].selectExpr(
        "population_id", "population_name AS population", "sort_order"
    )
    return with_totals.join(populations, "population_id").selectExpr(
        "*", f"{percent_of_total('count', 'total_count')} AS percentage"
    )


def shares(
    tables: TrialTables, samples: DataFrame, *, selective: bool = False
) -> DataFrame:
    """Return :func:`get_counts_with_totals`, excluding zero-total samples, whose percentages are undefined."""
    return get_counts_with_totals(tables, samples, selective=selective).filter(
        "total_count != 0"
    )


def summarise_shares(
    tables: TrialTables,
    samples: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Aggregate :func:`shares` with ``agg_func``, which must only combine rows with the same sample-level ``keys``.

    Intended for high-cardinality aggregations with nearly as many groups as rows. Map-side aggregation would fill
    memory without reducing the shuffle, so the raw rows are shuffled into fixed-size partitions instead. Only hot
    keys that are too large for one task, such as a control donor's, are aggregated before the shuffle.
    """
    n_partitions = _estimate_count_partitions(tables)
    is_hot_key = hot_key_predicate(
        samples, keys, max(get_rows_per_task(tables.spark) // len(CORE_PANEL), 1)
    )
    non_skewed = samples.filter(f"NOT {is_hot_key}") if is_hot_key else samples
    repartitioned = tables.replacing(
        cell_counts=tables["cell_counts"].repartition(n_partitions, "sample_id")
    )
    summary = agg_func(
        shares(
            repartitioned, non_skewed.repartition(n_partitions, "sample_id")
        ).repartition(n_partitions, *keys)
    )
    if is_hot_key:
        summary = summary.unionByName(
            agg_func(shares(tables, samples.filter(is_hot_key), selective=True))
        )
    return summary


def cohort_shares(tables: TrialTables, cohort: Cohort = DEFAULT_COHORT) -> DataFrame:
    """Return :func:`shares` for the cohort's samples with a yes/no response, across all time points."""
    return shares(tables, get_samples_with_outcome(tables, cohort), selective=True)


def compute_population_frequencies(tables: TrialTables) -> DataFrame:
    """Compute population percentages per sample to two decimals, sorted by sample code and display order."""
    return compute_panel_frequencies(
        tables, build_sample_panels(tables).orderBy("sample")
    )


def build_sample_panels(tables: TrialTables) -> DataFrame:
    """Build one row per ``sample`` with parallel arrays of ``counts`` and display-order positions (``places``).

    Unknown populations have a null position. Population names are resolved later, in
    :func:`compute_panel_frequencies`, to keep them out of the shuffles.
    """
    indexed = _get_display_order(tables).selectExpr(
        "posexplode(populations) AS (place, shown)"
    )
    positions = tables["cell_populations"].join(
        indexed, expr("shown = struct(sort_order, population_name)")
    )
    counts = tables["cell_counts"].join(
        broadcast(positions.select("population_id", "place")), "population_id", "left"
    )
    n_partitions = _estimate_count_partitions(tables)
    bundles = bundle(
        counts.select("sample_id", "place", "count"), ["sample_id"]
    ).repartition(n_partitions, "sample_id")
    panels = bundles.groupBy("sample_id").agg(
        *columns(parts="collect_list(struct(place, count))")
    )
    enriched = panels.join(
        get_samples(tables).repartition(n_partitions, "sample_id"), "sample_id"
    )
    return enriched.selectExpr(
        "sample", "flatten(parts.place) AS places", "flatten(parts.count) AS counts"
    )


def compute_panel_frequencies(tables: TrialTables, panels: DataFrame) -> DataFrame:
    """Explode :func:`build_sample_panels` output into known-population counts with ``percentage``, in display order."""
    total_expr = "aggregate(counts, bigint(NULL), (_sum, _count) -> coalesce(_sum + _count, _sum, _count))"
    panel_expr = "sort_array(arrays_zip(places, counts))"
    with_totals = panels.select(
        "sample", *columns(total_count=total_expr, panel=panel_expr)
    )
    exploded = with_totals.selectExpr(
        "sample", "total_count", "inline_outer(panel) AS (place, count)"
    )
    population_names = (
        _get_display_order(tables).select("populations.population_name").scalar()
    )
    percentage = columns(percentage=rounded_quotient("count", "total_count", times=100))
    return exploded.filter("place IS NOT NULL").select(
        "sample",
        "total_count",
        get(population_names, "place").alias("population"),
        "count",
        *percentage,
    )


def _get_display_order(tables: TrialTables) -> DataFrame:
    """Return one row with all ``populations`` in display order. The array is no larger than a full sample panel."""
    populations = tables["cell_populations"].filter("population_name IS NOT NULL")
    return populations.agg(
        *columns(
            populations="sort_array(collect_set(struct(sort_order, population_name)))"
        )
    )


def _estimate_count_partitions(tables: TrialTables) -> int:
    """Estimate the number of partitions for ``cell_counts`` from its row count.

    Counts compress so well that Spark's size-based partitioning would give each task many millions of rows.
    """
    return max(
        tables.spark.sparkContext.defaultParallelism,
        tables["cell_counts"].count() // COUNTS_PER_TASK,
    )


def compute_frequencies_by_response(
    tables: TrialTables, cohort: Cohort = DEFAULT_COHORT
) -> DataFrame:
    """Compute unrounded percentages for the cohort's yes/no samples, sorted by display order, response and sample."""
    output_cols = [
        "sample",
        "response",
        "population",
        "count",
        "total_count",
        "percentage",
    ]
    frequencies = get_counts_with_totals(
        tables, get_samples_with_outcome(tables, cohort), selective=True
    ).select(*output_cols, "sort_order")
    # A global sort reads its input twice (first to sample it), so materialize to avoid recomputing the joins.
    return (
        materialize(frequencies)
        .orderBy("sort_order", "response", "sample", "population")
        .select(*output_cols)
    )


def pivot_counts(tables: TrialTables, panel: Panel = CORE_PANEL) -> DataFrame:
    """Pivot counts to one column per panel population, with one row per ``sample_id`` that has any of them."""
    populations = tables.names("population").filter(
        f"population IN ({quote_literals(panel)})"
    )
    pivot_exprs = {
        name: f"max(IF(population = {literal(name)}, count, NULL))" for name in panel
    }
    return (
        tables["cell_counts"]
        .join(populations, "population_id")
        .groupBy("sample_id")
        .agg(*columns(**pivot_exprs))
    )


def get_complete_core_counts(tables: TrialTables, samples: DataFrame) -> DataFrame:
    """Return the samples whose five core counts are all present and positive, with those counts as columns."""
    complete_counts = pivot_counts(tables).filter(
        " AND ".join(f"{name} > 0" for name in CORE_PANEL)
    )
    return complete_counts.join(samples, "sample_id")


def build_wide_sheet(tables: TrialTables, panel: Panel = CORE_PANEL) -> DataFrame:
    """Denormalise the stored tables into a sample sheet with one row per sample, leaving values unchanged."""
    subjects = tables.with_names(
        get_subjects(tables), "project", "condition", how="left"
    )
    samples = tables.with_names(
        get_samples(tables), "treatment", "sample_type", how="left"
    )
    sheet = join_subjects(samples, subjects, "left").join(
        pivot_counts(tables, panel), "sample_id", "left"
    )
    return sheet.selectExpr(*map(identifier, get_sheet_columns(panel)))


def build_population_pairs(rows: DataFrame, value: str) -> DataFrame:
    """Return ``value`` for every population pair within each sample, as response, id_a, id_b, value_a and value_b.

    Population a sorts before b by name. A sample has at most one row per population, so its number of pairs is
    bounded by the panel size, regardless of the number of samples.
    """
    panel_expr = f"sort_array(collect_list(struct(population, population_id AS id, {value} AS value)))"
    return (
        rows.groupBy("sample_id", "response")
        .agg(*columns(panel=panel_expr))
        .selectExpr("response", "panel", "posexplode(panel) AS (place, a)")
        .selectExpr(
            "response", "a", "explode(slice(panel, place + 2, size(panel))) AS b"
        )
        .selectExpr(
            "response",
            "a.id AS id_a",
            "b.id AS id_b",
            "a.value AS value_a",
            "b.value AS value_b",
        )
    )


def with_pair_names(tables: TrialTables, pairs: DataFrame) -> DataFrame:
    """Add the ``population_a`` and ``population_b`` names for the ids from :func:`build_population_pairs`."""
    for side in "ab":
        pairs = pairs.join(
            tables.names("population").toDF(f"id_{side}", f"population_{side}"),
            f"id_{side}",
        )
    return pairs
