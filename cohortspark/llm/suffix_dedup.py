"""Exact substring deduplication using the maximal repeats of a suffix array.

The suffix array of a large corpus does not fit on one machine. :mod:`segments` partitions candidate suffixes across
tasks, each with a surrounding segment of less than ``2 * min_length`` bytes, and every task scans the enhanced suffix
array of its own segments. The resulting repeats are maximal within those segments, which is sufficient for
deduplication. :func:`find_repeat_groups` also extends them across segment boundaries to their full length.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from cohortspark.functions.sql_text import columns
from cohortspark.llm.corpus import (
    DOCUMENT_KEY,
    NULL_ID,
    PassthroughColumns,
    with_document_key,
)
from cohortspark.llm.segments import (
    SPANS_TYPE,
    Ranges,
    WindowSearch,
    compare,
    find_segments,
    minimizers,
    with_first_windows,
)
from cohortspark.llm.suffix_array import (
    Repeats,
    find_maximal_repeats,
    count_window_occurrences,
)
from cohortspark.llm.texts import (
    Texts,
    lengths_to_offsets,
    iter_chunk_slices,
    expand_ranges,
)
from cohortspark.llm.whole_repeats import extend_to_maximal_repeats
from cohortspark.operators.joins import join_many_to_one

MAX_GROUP_BYTES = 16 * 2**20


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 100, max_group_bytes: int = MAX_GROUP_BYTES
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_length`` bytes that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then by start offset within the document. Matches may overlap but never
    span documents. Adds ``removed``, the maximal removed spans (``start``, ``length``), and ``kept_bytes``, the
    remaining content. The latter is binary, since a span boundary can split a character. ``max_group_bytes`` limits
    the size of the suffix array that a task builds at once, and does not affect the result.

    Null text counts as empty, and long texts are not truncated. Null ids sort last, and different texts with the same
    id are ordered by hash. Rows with the same id and text count as one document and all get the same result. Empty
    input returns no rows, and other columns pass through.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    search = _build_window_search(min_length, max_group_bytes)
    marked_df = with_first_windows(
        with_document_key(passthrough.rows),
        search,
        partial(_find_duplicate_windows, min_length=min_length),
    )

    @arrow_udf(f"struct<removed: {SPANS_TYPE}, kept_bytes: binary>")
    def remove_spans_udf(contents: pa.Array, first_windows: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _cut(search, contents[chunk], first_windows[chunk])
                for chunk in iter_chunk_slices(contents)
            ]
        )

    result_df = marked_df.withColumn(
        "_cut", remove_spans_udf(col("text").cast("binary"), "_firsts")
    )
    return passthrough.restore(
        result_df, removed="_cut.removed", kept_bytes="_cut.kept_bytes"
    )


def find_repeat_groups(
    docs: DataFrame, min_length: int = 100, max_group_bytes: int = MAX_GROUP_BYTES
) -> DataFrame:
    """Find the maximal repeats in a corpus and all their occurrences, to show which documents share content.

    Every repeated substring of ``min_length`` bytes is extended in both directions as far as possible without losing
    an occurrence, and each distinct result is a group. Returns one row per occurrence: the group key
    (``first_doc_id``, ``first_start``, ``length``) and the occurrence's ``doc_id`` and ``start``. Nulls, duplicate
    rows and other edge cases are handled as in :func:`remove_repeated_bytes`; other columns are dropped.
    """
    search = _build_window_search(min_length, max_group_bytes)
    docs = with_document_key(PassthroughColumns(docs, "doc_id", "text").rows)
    segments = find_segments(docs, search)
    segment_seeds = compare(
        segments,
        partial(_find_repeat_seeds, min_length=min_length),
        "content binary, offset int, length int",
    )
    repeats = segment_seeds.groupBy("content").agg(
        *columns(repeats="collect_list(struct(offset, length))")
    )
    occurrences = segments.shared.select(*DOCUMENT_KEY, "start", "content").distinct()
    seeds = join_many_to_one(
        occurrences, repeats, ["content"], spread_by="_id"
    ).selectExpr("*", "inline(repeats)")
    repeat_hash_expr = "unhex(sha2(substr(content, offset + 1, length), 256)) AS repeat"
    seeds = seeds.selectExpr(
        repeat_hash_expr, "length", *DOCUMENT_KEY, "start + offset AS start"
    )
    return extend_to_maximal_repeats(
        seeds, docs.selectExpr(*DOCUMENT_KEY, "binary(text) AS content")
    ).selectExpr(
        f"nullif(first._id, {NULL_ID}) AS first_doc_id",
        "first.start AS first_start",
        "length",
        f"nullif(_id, {NULL_ID}) AS doc_id",
        "start",
    )


def _build_window_search(min_length: int, max_group_bytes: int) -> WindowSearch:
    return WindowSearch(
        Texts.of,
        min_length,
        partial(minimizers, share=0.32),
        max_group_bytes // max(2 * min_length, 1),
    )


def _find_segment_repeats(segments: pa.RecordBatch, min_length: int) -> Repeats:
    """Find the maximal repeats among distinct segments. A segment with a unique anchor can only match itself."""
    anchors = segments["anchor"].to_numpy()
    matches_next = np.append(anchors[1:] == anchors[:-1], False)
    candidates = np.flatnonzero(
        matches_next | np.roll(matches_next, 1) | np.asarray(segments["periodic"])
    )
    repeats = find_maximal_repeats(
        Texts.of(segments["content"].take(candidates)), min_length
    )
    return repeats._replace(texts=candidates[repeats.texts])


def _find_duplicate_windows(segments: pa.RecordBatch, min_length: int) -> Ranges:
    """Return the window ranges covered by all but the first occurrence of each repeat."""
    repeats = _find_segment_repeats(segments, min_length)
    is_duplicate = np.diff(repeats.groups, prepend=-1) == 0
    starts = (
        lengths_to_offsets(segments["n_windows"].to_numpy())[repeats.texts]
        + repeats.offsets
    )
    return Ranges(starts[is_duplicate], repeats.lengths[is_duplicate] - min_length + 1)


def _find_repeat_seeds(segments: pa.RecordBatch, min_length: int) -> pa.RecordBatch:
    """Locate the maximal repeats in each distinct segment. A duplicated segment is itself a repeat.

    A repeat is only guaranteed to have all its occurrences within segments if one of its windows occurs nowhere else.
    """
    repeats = _find_segment_repeats(segments, min_length)
    n_windows = segments["n_windows"].to_numpy()
    duplicate_indices = np.flatnonzero(np.asarray(segments["has_copies"]))
    text_indices = np.append(repeats.texts, duplicate_indices)
    offsets = np.append(repeats.offsets, np.zeros_like(duplicate_indices))
    n_seed_windows = np.append(
        repeats.lengths - min_length + 1, n_windows[duplicate_indices]
    )
    n_occurrences = np.append(
        np.bincount(repeats.groups)[repeats.groups], np.ones_like(duplicate_indices)
    )

    counts = count_window_occurrences(Texts.of(segments["content"]), min_length)
    min_counts = np.minimum.reduceat(
        counts[
            expand_ranges(
                lengths_to_offsets(n_windows)[text_indices] + offsets, n_seed_windows
            )
        ],
        lengths_to_offsets(n_seed_windows)[:-1],
    )
    spans = {
        "offset": offsets.astype(np.int32),
        "length": (n_seed_windows + min_length - 1).astype(np.int32),
    }
    return pa.record_batch(
        {"content": segments["content"].take(text_indices), **spans}
    ).filter(min_counts == n_occurrences)


def _cut(search: WindowSearch, contents: pa.Array, first_windows: pa.Array) -> pa.Array:
    texts = Texts.of(contents)
    removed_spans = search.repeated_units(texts, first_windows)
    field_arrays = [
        removed_spans.per_text(texts),
        texts.without(*removed_spans).to_arrow(),
    ]
    return pa.StructArray.from_arrays(field_arrays, ["removed", "kept_bytes"])
