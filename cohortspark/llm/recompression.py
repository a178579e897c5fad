"""Exact deduplication of word sequences using recompression (Jeż, 2016).

Each round replaces every run of one symbol with a new symbol, partitions the alphabet into a left and a right half,
and replaces every adjacent left-right pair with a new symbol. Symbol ids and the partition both come from content
hashes, so they are identical in every task and no dictionary has to be shuffled. Two occurrences of a passage
therefore get the same symbols, except near their boundaries.

Boundary effects are tracked exactly: each symbol stores its *context*, the range of words it depends on. A symbol
whose context lies inside a window is produced in every occurrence of that window. The highest-ranked such symbol is
the window's anchor; :mod:`segments` counts anchors over the corpus and groups the windows that share one, which are
then verified word for word.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from cohortspark.llm.corpus import PassthroughColumns, with_document_key
from cohortspark.llm.segments import (
    SPANS_TYPE,
    Ranges,
    WindowSearch,
    with_first_windows,
)
from cohortspark.llm.texts import (
    GOLDEN_GAMMA,
    Texts,
    Words,
    iter_chunk_slices,
    expand_ranges,
    mix64,
)

MAX_GROUP_WINDOWS = 100_000

_POSITION_BITS = 28


class Symbols(NamedTuple):
    """A sequence of symbols, each covering the words ``[start, end)`` and determined by the context ``[low, high)``."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray


def remove_repeated_words(
    docs: DataFrame, window: int = 20, max_group_windows: int = MAX_GROUP_WINDOWS
) -> DataFrame:
    """Remove every word in a sequence of ``window`` words that also occurs at an earlier position.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same document. Words are compared
    verbatim, ignoring the whitespace between them. Adds ``n_words``, ``removed`` (the maximal removed word spans, as
    ``start`` and ``length``) and ``kept_text`` (the text without those words and their trailing whitespace).
    ``max_group_windows`` limits how many windows a task verifies at once and does not affect the result.

    Null text is treated as empty, and texts are never truncated. Null ids sort last, and different texts with the
    same id are ordered by hash. Rows with the same id and text count as one document, and each gets its result.
    Empty input returns no rows, and other columns pass through.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    results = _with_dedup_result(passthrough.rows, window, max_group_windows)
    return passthrough.restore(
        results,
        n_words="_cut.n_words",
        removed="_cut.removed",
        kept_text="string(_cut.kept)",
    )


def without_repeated_words(docs: DataFrame, window: int = 20) -> DataFrame:
    """Replace each document's text with the ``kept_text`` from :func:`remove_repeated_words`.

    Documents with no words removed, including null and empty ones, are unchanged. Documents with every word removed
    are dropped. If there is an ``n_chars`` column, it is updated to match the new text.
    """
    length_cols = ["n_chars"] if "n_chars" in docs.columns else []
    passthrough = PassthroughColumns(docs, "doc_id", "text", *length_cols)
    results = _with_dedup_result(passthrough.rows, window, MAX_GROUP_WINDOWS).filter(
        "NOT get(_cut.removed, 0).length <=> _cut.n_words"
    )
    updates = {
        "text": "string(_cut.kept)",
        **dict.fromkeys(length_cols, "length(string(_cut.kept))"),
    }
    updates = {
        name: expr(f"IF(size(_cut.removed) > 0, {sql}, {name})")
        for name, sql in updates.items()
    }
    return passthrough.restore(results.withColumns(updates))


def interior_symbols(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchor each window at the best symbol whose context it contains, hashed with the symbol's two adjacent words.

    A symbol covering at least a fifth of the window is rarely shared by chance, so among those the one that can anchor
    the most windows ranks highest. A window with no candidate, such as the middle of a long run, falls back to a hash
    of its first and last words.
    """
    positions = np.arange(len(words), dtype=np.int32)
    padded = np.pad(words, 1)
    symbols = compress_runs(
        Symbols(words, positions, positions + 1, positions, positions + 1), padded
    )
    levels = []
    for level in range(2 * window.bit_length()):
        eligible = np.flatnonzero(
            (symbols.high - symbols.low <= window) & (symbols.end - symbols.start > 1)
        )
        levels.append([field[eligible] for field in symbols])
        symbols = compress_runs(compress_pairs(symbols, level), padded)

    candidates = Symbols(*map(np.concatenate, zip(*levels, strict=True)))
    keys = mix64(
        mix64(candidates.name + padded[candidates.start] * GOLDEN_GAMMA)
        + padded[candidates.end + 1]
    )
    n_windows = window - (candidates.high - candidates.low) + 1
    scores = (
        np.minimum(candidates.end - candidates.start, window // 5).astype(np.int64)
        * (window + 1)
        + n_windows
    )
    # Break ties by level and position, which order the same way in every occurrence of a window.
    ranks = (scores << _POSITION_BITS) + np.arange(len(keys))
    best = _max_over_covering_ranges(
        candidates.high, n_windows, ranks, len(words) + window + 2
    )[window : len(words) + 1]
    anchors = mix64(words[: len(best)] * GOLDEN_GAMMA + words[window - 1 :])
    anchors[best > 0] = keys[best[best > 0] % 2**_POSITION_BITS]
    return anchors, (best == 0) | (best != np.roll(best, 1))


def compress_runs(symbols: Symbols, padded: np.ndarray) -> Symbols:
    """Collapse each maximal run of equal symbols into one symbol. ``padded`` is the words padded by one at each end.

    The adjacent word is usually enough to determine a run boundary. The context is extended to the whole neighbouring
    symbol only when that word could continue the run.
    """
    is_run_start = np.append(True, symbols.name[1:] != symbols.name[:-1])
    starts = np.flatnonzero(is_run_start)
    runs = Symbols(*(field[starts] for field in symbols))
    repeats = np.flatnonzero(~is_run_start)
    run_idx = repeats - np.arange(1, len(repeats) + 1)
    np.maximum.at(runs.end, run_idx, symbols.end[repeats])
    np.minimum.at(runs.low, run_idx, symbols.low[repeats])
    np.maximum.at(runs.high, run_idx, symbols.high[repeats])
    long_runs, n_repeats = np.unique(run_idx, return_counts=True)
    runs.name[long_runs] = mix64(runs.name[long_runs] + n_repeats.astype(np.uint64))

    np.minimum(runs.low, runs.start - 1, out=runs.low)
    np.maximum(runs.high, runs.end + 1, out=runs.high)
    first_words = padded[1:].take(runs.start)
    last_words = padded.take(runs.end)
    ambiguous_left = np.flatnonzero(last_words[:-1] == last_words[1:]) + 1
    ambiguous_right = np.flatnonzero(first_words[:-1] == first_words[1:])
    for idx, neighbours in (ambiguous_left, starts[ambiguous_left] - 1), (
        ambiguous_right,
        starts[ambiguous_right + 1],
    ):
        runs.low[idx] = np.minimum(runs.low[idx], symbols.low[neighbours])
        runs.high[idx] = np.maximum(runs.high[idx], symbols.high[neighbours])
    return runs


def compress_pairs(symbols: Symbols, level: int) -> Symbols:
    """Merge each adjacent left-right pair into one symbol, using this level's partition of the alphabet."""
    is_left = (symbols.name >> level % 64) & 1 == 1
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    output_idx = np.flatnonzero(~np.roll(is_pair_start, 1))
    # Each symbol depends on the one neighbour it could pair with, even if the two are not merged.
    neighbours = np.clip(output_idx + 2 * is_left[output_idx] - 1, 0, len(is_left) - 1)
    symbol_ids = symbols.name[output_idx]
    is_pair = is_pair_start[output_idx]
    pairs = np.flatnonzero(is_pair)
    symbol_ids[pairs] = mix64(
        symbol_ids[pairs] * GOLDEN_GAMMA + symbols.name[neighbours[pairs]]
    )
    return Symbols(
        symbol_ids,
        symbols.start[output_idx],
        symbols.end[output_idx + is_pair],
        np.minimum(symbols.low[output_idx], symbols.low[neighbours]),
        np.maximum(symbols.high[output_idx], symbols.high[neighbours]),
    )


def _max_over_covering_ranges(
    starts: np.ndarray, lengths: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """Return the maximum value among the ranges covering each position, or 0 if there are none.

    Uses a reverse sparse table: each range is stored as two power-of-two blocks, then pushed down level by level.
    """
    powers = np.frexp(lengths)[1].astype(np.int64) - 1
    table = np.zeros((powers.max(initial=0) + 1, size), np.int64)
    for block_starts in starts, starts + lengths - (1 << powers):
        np.maximum.at(table.ravel(), powers * size + block_starts, values)
    for power in range(len(table) - 1, 0, -1):
        half, lower = 2 ** (power - 1), table[power - 1]
        np.maximum(lower, table[power], out=lower)
        np.maximum(lower[half:], table[power, :-half], out=lower[half:])
    return table[0]


def _find_duplicate_windows(segments: pa.RecordBatch, window: int) -> Ranges:
    """Find exact duplicates of earlier windows. Relies on Arrow assigning dictionary codes in first-seen order."""
    words = Words.of(segments["content"])
    codes = (
        Texts(words.data, words.edges).to_arrow().dictionary_encode().indices.to_numpy()
    )
    rows = sliding_window_view(codes, window)[
        expand_ranges(words.bounds[:-1], segments["n_windows"].to_numpy())
    ]
    windows = pa.Array.from_buffers(
        pa.binary(window * codes.itemsize), len(rows), [None, pa.py_buffer(rows)]
    )
    max_codes = np.maximum.accumulate(windows.dictionary_encode().indices.to_numpy())
    duplicates = np.flatnonzero(np.diff(max_codes, prepend=-1) == 0)
    return Ranges(duplicates, np.ones_like(duplicates))


def _with_dedup_result(
    docs: DataFrame, window: int, max_group_windows: int
) -> DataFrame:
    search = WindowSearch(Words.of, window, interior_symbols, max_group_windows)
    annotated_df = with_first_windows(
        with_document_key(docs), search, partial(_find_duplicate_windows, window=window)
    )

    @arrow_udf(f"struct<n_words: long, removed: {SPANS_TYPE}, kept: binary>")
    def deduplicate(contents: pa.Array, first_seen: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _cut(search, contents[rows], first_seen[rows])
                for rows in iter_chunk_slices(contents)
            ]
        )

    # Mark the UDF nondeterministic so that a filter on its result does not make Spark evaluate it twice.
    return annotated_df.withColumn(
        "_cut", deduplicate.asNondeterministic()(col("text").cast("binary"), "_firsts")
    )


def _cut(search: WindowSearch, contents: pa.Array, first_seen: pa.Array) -> pa.Array:
    texts = Texts.of(contents)
    words = Words.of(contents)
    removed = search.repeated_units(words, first_seen)
    starts = words.origins[removed.starts]
    next_word_starts = np.append(words.origins, len(texts.data))[
        removed.starts + removed.lengths
    ]
    deduplicated = texts.without(
        starts,
        np.minimum(next_word_starts, texts.bounds[removed.owners(words) + 1]) - starts,
    )
    fields = [np.diff(words.bounds), removed.per_text(words), deduplicated.to_arrow()]
    return pa.StructArray.from_arrays(fields, ["n_words", "removed", "kept"])
