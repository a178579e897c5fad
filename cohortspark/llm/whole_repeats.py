"""Extend repeats that were truncated at segment boundaries into maximal repeats.

A repeat extends by the longest common prefix of its occurrences' contexts, which equals the common prefix of the
lexicographic min and max. Both are aggregates, so the occurrences never have to be collected in a single task.
"""

from pyspark.sql import DataFrame

from cohortspark.functions.sql_text import columns
from cohortspark.llm.corpus import DOCUMENT_KEY
from cohortspark.operators.joins import join_many_to_one, union_all
from cohortspark.scratch import MaterializedResult, materialize, materialize_with_count

_INITIAL_EXTENSION_BYTES = 128
_EXTENSION_GROWTH_FACTOR = 16


def extend_to_maximal_repeats(seeds: DataFrame, documents: DataFrame) -> DataFrame:
    """Extend each repeat left and right for as long as all of its occurrences still match.

    ``seeds`` has one row per occurrence, with its ``repeat`` id, ``length``, document key and ``start``.
    ``documents`` has each document's ``content``. Returns the distinct occurrences, each with the position of
    its repeat's ``first`` occurrence.
    """
    pending = materialize_with_count(_merge_overlapping(materialize_with_count(seeds)))
    max_bytes = _INITIAL_EXTENSION_BYTES
    completed = []
    while not completed or pending.n_rows:
        extended_df = materialize(_extend_repeats(pending, documents, max_bytes))
        completed.append(extended_df.filter("is_whole"))
        incomplete_df = extended_df.filter("NOT is_whole")
        pending = MaterializedResult(incomplete_df, incomplete_df.count())
        max_bytes = min(max_bytes * _EXTENSION_GROWTH_FACTOR, 2**28)
    return (
        union_all(completed)
        .select("first", "length", *DOCUMENT_KEY, "start")
        .distinct()
    )


def _merge_overlapping(seeds: MaterializedResult) -> DataFrame:
    """Merge overlapping repeats whose occurrences have the same relative offsets. A long passage produces many of these."""
    first_occurrences = seeds.rows.groupBy("repeat").agg(
        *columns(first="min(struct(_id, _variant, start))")
    )
    occurrences = materialize_with_count(
        join_many_to_one(seeds, first_occurrences, ["repeat"], spread_by="_id")
    )
    fingerprint_expr = (
        "struct(count(*), bit_xor(xxhash64(_id, _variant, start - first.start)))"
    )
    repeats = occurrences.rows.groupBy("repeat", "first", "length").agg(
        *columns(pattern=fingerprint_expr)
    )

    window_spec = (
        "PARTITION BY first._id, first._variant, pattern ORDER BY first.start, length"
    )
    prev_max_end = f"max(first.start + length) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    chained_df = repeats.selectExpr("*", f"first.start > {prev_max_end} AS is_apart")
    chained_df = chained_df.selectExpr(
        "*", f"count_if(is_apart) OVER ({window_spec}) AS chain"
    )
    chains = chained_df.groupBy("first._id", "first._variant", "pattern", "chain").agg(
        *columns(
            repeat="min_by(repeat, struct(first, length))",
            whole="max(first.start + length) - min(first.start)",
        )
    )
    merged_df = join_many_to_one(
        occurrences, chains.select("repeat", "whole"), ["repeat"], spread_by="_id"
    )
    return merged_df.selectExpr(
        "repeat", "first", "whole AS length", *DOCUMENT_KEY, "start"
    )


def _extend_repeats(
    occurrences: MaterializedResult, documents: DataFrame, max_bytes: int
) -> DataFrame:
    """Extend repeats by up to ``max_bytes`` in each direction. ``is_whole`` is true if neither side hit that limit."""
    spans = occurrences.rows.groupBy(*DOCUMENT_KEY).agg(
        *columns(spans="collect_list(struct(repeat, start, length))")
    )
    context_exprs = {
        "before": f"reverse(hex(substr(content, greatest(start - {max_bytes}, 0) + 1, least(start, {max_bytes}))))",
        "after": f"hex(substr(content, start + length + 1, {max_bytes}))",
    }
    contexts = (
        documents.join(spans, DOCUMENT_KEY)
        .selectExpr("content", "inline(spans)")
        .select("repeat", *columns(**context_exprs))
    )
    extension_exprs = {
        side: f"int({_common_prefix_length(f'min({side})', f'max({side})')} div 2)"
        for side in context_exprs
    }
    extensions = contexts.groupBy("repeat").agg(*columns(**extension_exprs))
    return join_many_to_one(
        occurrences, extensions, ["repeat"], spread_by="_id"
    ).selectExpr(
        "repeat",
        "struct(first._id, first._variant, first.start - before AS start) AS first",
        "before + length + after AS length",
        *DOCUMENT_KEY,
        "start - before AS start",
        f"greatest(before, after) < {max_bytes} AS is_whole",
    )


def _common_prefix_length(min_expr: str, max_expr: str) -> str:
    """Build a SQL expression that finds the common prefix length of two ASCII strings by binary search."""
    candidate_length = "known + shiftleft(1, bit)"
    prefix_matches = f"{candidate_length} <= octet_length({min_expr}) AND startswith({max_expr}, left({min_expr}, {candidate_length}))"
    return f"aggregate(sequence(29, 0), 0, (known, bit) -> IF({prefix_matches}, {candidate_length}, known))"
