"""Duplicate window detection across a corpus without shuffling every window.

A *window* is a fixed number of consecutive units (bytes or words) in one text. Its *anchor* is a key that depends
only on the window's content and is usually shared by neighbouring windows. A *segment* is a span of text whose
windows have the same anchor. Identical windows therefore lie in segments with the same anchor, and the search has
four steps:

1. Count anchors. A segment whose anchor occurs once has no duplicates, which prunes most of a corpus.
2. Extract the remaining segments and deduplicate them, keeping the first occurrence.
3. Split skewed anchors (too many distinct segments) using progressively longer anchors, up to the whole window.
4. Compare each anchor's segments within a single task.

Only *first* occurrences are joined back to their documents; everything else is a duplicate. Even a passage that makes
up a third of the corpus is thus one row after map-side aggregation, and is never joined to its copies. Hashes only
determine which segments are compared; equality is checked on the text, so results are exact.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortspark.functions.sql_text import columns
from cohortspark.llm.corpus import DOCUMENT_KEY, releasing_shuffles
from cohortspark.llm.texts import (
    GOLDEN_GAMMA,
    Texts,
    Words,
    lengths_to_offsets,
    iter_chunk_slices,
    find_gaps,
    expand_ranges,
    mix64,
)
from cohortspark.operators.joins import join_many_to_one, union_all
from cohortspark.operators.partitions import skew_threshold, repartition_small_input
from cohortspark.scratch import (
    MaterializedResult,
    materialize,
    materialize_with_count,
    materialize_with_cleanup,
)

Units = Texts | Words
Anchoring = Callable[[np.ndarray, int], tuple[np.ndarray, np.ndarray]]
"""Maps unit ids and a window length to each window's anchor and whether it moved since the previous window."""

SPANS_TYPE = "array<struct<start: int, length: int>>"

_BLOCK_UNITS = 2**15
_RESPLIT_ANCHOR_FRACTIONS = (0.7, 0.9, 1.0)
"""Anchor length as a fraction of the window, for each round of splitting."""
_LOCATION_SCHEMA = "_id long, _variant long, start int, n_windows int"
_ANCHORED_SCHEMA = f"{_LOCATION_SCHEMA}, anchor long, periodic boolean"


class Ranges(NamedTuple):
    """Unit ranges in ascending order, as offsets into a batch of concatenated texts."""

    starts: np.ndarray
    lengths: np.ndarray

    def owners(self, units: Units) -> np.ndarray:
        """Return the index of the text in which each range starts."""
        return np.searchsorted(units.bounds, self.starts, "right") - 1

    def per_text(self, units: Units) -> pa.Array:
        """Group the ranges by text into a ``SPANS_TYPE`` column, with offsets relative to each text."""
        starts = self.starts - units.bounds[self.owners(units)]
        spans = pa.StructArray.from_arrays(
            [np.int32(starts), np.int32(self.lengths)], ["start", "length"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(self.starts, units.bounds).astype(np.int32), spans
        )


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values in O(log width) passes. The last pass's inputs may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def minimizers(
    names: np.ndarray, window: int, share: float
) -> tuple[np.ndarray, np.ndarray]:
    """Anchor each window at the minimum hash of its substrings of length ``share * window``."""
    length = max(1, round(share * window))
    hashes = mix64(
        sliding_reduce(
            names,
            length,
            lambda left, right: (left ^ (left >> 29)) * GOLDEN_GAMMA + right,
        )
    )
    min_hashes = sliding_reduce(hashes, window - length + 1, np.minimum)
    return min_hashes, np.append(True, hashes[: len(min_hashes) - 1] == min_hashes[:-1])


class Segments(NamedTuple):
    """A corpus split into unique segments and duplicate candidates."""

    lonely: DataFrame
    """Per-document ``_firsts``: the window ranges with a unique anchor, packed as ``start << 32 | count``."""

    shared: DataFrame
    """All remaining segments: document key, ``start``, ``n_windows``, ``anchor``, ``periodic`` and ``content``."""

    distinct: DataFrame
    """The first occurrence of each shared segment, with a ``has_copies`` flag."""


@dataclass(frozen=True)
class WindowSearch:
    """Settings and executor-side logic for splitting texts into segments.

    An anchor is split if its distinct segments have more than ``group_windows`` windows in total, or if their count
    exceeds the per-partition skew threshold.
    """

    read_units: Callable[[pa.Array], Units]
    window: int
    anchoring: Anchoring
    group_windows: int

    def __post_init__(self):
        if self.window < 1:
            raise ValueError("A window needs at least one unit.")

    def repeated_units(self, units: Units, first_seen: pa.Array) -> Ranges:
        """Return the maximal unit ranges of each text that are covered by windows not in ``first_seen``."""
        windows = self._other_windows(units, first_seen)
        ends = windows.starts + windows.lengths + self.window - 1
        is_range_start = (np.diff(windows.owners(units), prepend=-1) > 0) | (
            windows.starts > np.roll(ends, 1)
        )
        return Ranges(
            windows.starts[is_range_start],
            ends[np.roll(is_range_start, -1)] - windows.starts[is_range_start],
        )

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the location and anchor of every segment."""
        for texts in _split_batches(batches):
            yield from (
                rows for rows, _ in self._cut(texts, self.read_units(texts["content"]))
            )

    def cut_out(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield segments and their content for all windows not in ``_firsts``."""
        for texts in _split_batches(batches):
            all_units = self.read_units(texts["content"])
            candidates = self._other_windows(all_units, texts["_firsts"])
            units = self.read_units(
                all_units.take(
                    candidates.starts, candidates.lengths + self.window - 1
                ).to_arrow()
            )
            for rows, windows in self._cut(
                _locate_windows(texts, all_units.bounds, candidates), units
            ):
                content = units.take(windows.starts, windows.lengths + self.window - 1)
                yield rows.append_column("content", content.to_arrow())

    def _other_windows(self, units: Units, first_seen: pa.Array) -> Ranges:
        packed = first_seen.flatten().to_numpy()
        starts = (packed >> 32) + np.repeat(
            units.bounds[:-1], pc.list_value_length(first_seen).fill_null(0).to_numpy()
        )
        tail_starts = np.maximum(units.bounds[:-1], units.bounds[1:] - self.window + 1)
        ends = np.concatenate([starts + (packed & 0xFFFFFFFF), units.bounds[1:]])
        starts, ends = find_gaps(
            np.concatenate([starts, tail_starts]), ends, units.bounds[-1]
        )
        # Single-unit windows leave no gap between adjacent texts, so split ranges at text boundaries.
        splits = np.unique(units.bounds)
        splits = splits[
            np.searchsorted(starts, splits) > np.searchsorted(ends, splits, "right")
        ]
        starts = np.sort(np.append(starts, splits))
        ends = np.sort(np.append(ends, splits))
        return Ranges(starts, ends - starts)

    def _cut(
        self, texts: pa.RecordBatch, units: Units
    ) -> Iterator[tuple[pa.RecordBatch, Ranges]]:
        """Split texts into segments of at most ``window`` windows. A ``periodic`` segment may repeat internally."""
        unit_ids = units.names()
        boundaries = np.concatenate([units.bounds, units.bounds - self.window + 1])
        for offset in range(0, len(unit_ids) - self.window + 1, _BLOCK_UNITS):
            block = unit_ids[offset : offset + _BLOCK_UNITS + self.window - 1].astype(
                np.uint64
            )
            anchors, anchor_moved = self.anchoring(block, self.window)
            is_segment_start = np.append(True, anchors[1:] != anchors[:-1])
            is_segment_start[
                boundaries[
                    (boundaries >= offset) & (boundaries < offset + len(anchors))
                ]
                - offset
            ] = True
            starts = np.flatnonzero(is_segment_start)
            n_pieces = -(-np.diff(starts, append=len(anchors)) // self.window)
            starts = np.repeat(starts, n_pieces) + self.window * expand_ranges(
                0, n_pieces
            )
            anchor_moved[starts] = False

            windows = Ranges(starts + offset, np.diff(starts, append=len(anchors)))
            in_bounds = (
                windows.starts + self.window <= units.bounds[windows.owners(units) + 1]
            )
            windows = Ranges(windows.starts[in_bounds], windows.lengths[in_bounds])
            rows = _locate_windows(texts, units.bounds, windows)
            rows = rows.append_column(
                "anchor", pa.array(anchors[starts[in_bounds]].view(np.int64))
            )
            is_periodic = np.logical_or.reduceat(anchor_moved, starts)[in_bounds]
            yield rows.append_column("periodic", pa.array(is_periodic)), windows


def find_segments(docs: DataFrame, search: WindowSearch) -> Segments:
    """Find unique segments and duplicate candidates (steps 1 to 3). ``docs`` must have the document key columns."""
    texts = docs.selectExpr(*DOCUMENT_KEY, "0 AS start", "binary(text) AS content")
    with releasing_shuffles(docs.sparkSession):
        anchors = repartition_small_input(texts).mapInArrow(
            search.anchors, _ANCHORED_SCHEMA
        )
        location_aggs = {
            name: f"min({name})" for name in (*DOCUMENT_KEY, "start", "n_windows")
        }
        anchor_counts = anchors.groupBy("anchor").agg(
            *columns(n="sum(1 + int(periodic))", **location_aggs)
        )
        unique_ranges = materialize(
            _collect_ranges_by_document(anchor_counts.filter("n = 1"))
        )
        shared = _extract_segments(
            texts.join(unique_ranges, DOCUMENT_KEY, "left"), search
        )
        return Segments(unique_ranges, *_split_skewed_anchors(shared, search))


def compare(
    segments: Segments,
    compare_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``compare_fn`` to the distinct segments (step 4), batched as whole anchor groups, each in corpus order."""
    sorted_df = segments.distinct.repartition("anchor").sortWithinPartitions(
        "anchor", *DOCUMENT_KEY, "start"
    )
    return sorted_df.mapInArrow(
        lambda batches: map(compare_fn, _rebatch_by_anchor(batches)), schema
    )


def with_first_windows(
    docs: DataFrame,
    search: WindowSearch,
    find_repeats: Callable[[pa.RecordBatch], Ranges],
) -> DataFrame:
    """Add ``_firsts``, the ranges of windows with no earlier occurrence. ``docs`` must have the document key columns.

    ``find_repeats`` receives the same batches as ``compare_fn`` in :func:`compare`. It returns ranges, in any order,
    covering the windows that duplicate an earlier one, with windows indexed consecutively across the batch's segments.
    """

    def find_first_windows() -> DataFrame:
        segments = find_segments(docs, search)
        verified_df = _collect_ranges_by_document(
            compare(segments, partial(_firsts, find_repeats), _LOCATION_SCHEMA)
        )
        by_document = segments.lonely.union(verified_df).groupBy(*DOCUMENT_KEY)
        return by_document.agg(*columns(_firsts="flatten(collect_list(_firsts))"))

    with releasing_shuffles(docs.sparkSession):
        return docs.join(
            materialize_with_cleanup(docs.sparkSession, find_first_windows),
            DOCUMENT_KEY,
            "left",
        )


def _extract_segments(texts: DataFrame, search: WindowSearch) -> MaterializedResult:
    return materialize_with_count(
        texts.mapInArrow(search.cut_out, f"{_ANCHORED_SCHEMA}, content binary")
    )


def _deduplicate_segments(shared: DataFrame) -> MaterializedResult:
    loc = "struct(_id, _variant, start)"
    keys = ["anchor", "content", "n_windows", "periodic"]
    distinct_df = shared.groupBy(*keys).agg(
        *columns(first=f"min({loc})", has_copies=f"min({loc}) != max({loc})")
    )
    return materialize_with_count(distinct_df.select(*keys, "has_copies", "first.*"))


def _split_skewed_anchors(
    shared: MaterializedResult, search: WindowSearch
) -> tuple[DataFrame, DataFrame]:
    """Split skewed anchors using progressively longer minimizers, and return the shared and distinct segments."""
    distinct, unskewed_parts = _deduplicate_segments(shared.rows), []
    max_segments = skew_threshold(shared.rows.sparkSession, distinct.n_rows)
    is_skewed = f"sum(n_windows) > {search.group_windows} OR count(*) > {max_segments}"
    for fraction in _RESPLIT_ANCHOR_FRACTIONS:
        skew_flags = distinct.rows.groupBy("anchor").agg(*columns(crowded=is_skewed))
        skewed, n_skewed = materialize_with_count(skew_flags.filter("crowded"))
        if not n_skewed:
            break
        flagged = [
            join_many_to_one(rows, skewed, ["anchor"], "left", spread_by="_id")
            for rows in (shared, distinct)
        ]
        unskewed_parts.append(
            [df.filter("crowded IS NULL").drop("crowded") for df in flagged]
        )
        skewed_segments = (
            flagged[0]
            .filter("crowded")
            .selectExpr("*", "CAST(NULL AS array<long>) AS _firsts")
        )
        shared = _extract_segments(
            skewed_segments,
            replace(search, anchoring=partial(minimizers, share=fraction)),
        )
        distinct = _deduplicate_segments(shared.rows)
    return tuple(
        map(union_all, zip(*unskewed_parts, (shared.rows, distinct.rows), strict=True))
    )


def _locate_windows(
    texts: pa.RecordBatch, bounds: np.ndarray, windows: Ranges
) -> pa.RecordBatch:
    """Map batch-relative window ranges to document keys and offsets, using the locations of the enclosing ``texts``."""
    text_idx = np.searchsorted(bounds, windows.starts, "right") - 1
    starts = texts["start"].to_numpy()[text_idx] + windows.starts - bounds[text_idx]
    keys = {name: texts[name].take(text_idx) for name in DOCUMENT_KEY}
    return pa.record_batch(
        {
            **keys,
            "start": starts.astype(np.int32),
            "n_windows": windows.lengths.astype(np.int32),
        }
    )


def _firsts(
    find_repeats: Callable[[pa.RecordBatch], Ranges], segments: pa.RecordBatch
) -> pa.RecordBatch:
    """Return the locations of the windows that ``find_repeats`` does not report as duplicates."""
    bounds = lengths_to_offsets(segments["n_windows"].to_numpy())
    repeats = find_repeats(segments)
    # Pad each segment by one position so that uncovered ranges of adjacent segments do not merge.
    starts = repeats.starts + np.searchsorted(bounds, repeats.starts, "right") - 1
    bounds = bounds + np.arange(len(bounds))
    starts, ends = find_gaps(
        np.append(starts, bounds[1:] - 1),
        np.append(starts + repeats.lengths, bounds[1:]),
        bounds[-1],
    )
    return _locate_windows(segments, bounds, Ranges(starts, ends - starts))


def _collect_ranges_by_document(ranges: DataFrame) -> DataFrame:
    return ranges.groupBy(*DOCUMENT_KEY).agg(
        *columns(_firsts="collect_list(shiftleft(bigint(start), 32) | n_windows)")
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for batch in batches
        if len(batch)
        for rows in iter_chunk_slices(batch["content"])
    )


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by anchor into small batches, keeping each anchor's rows in one batch."""
    buffer = []
    for chunk in _split_batches(batches):
        anchors = chunk["anchor"].to_numpy()
        last_group_start = int(np.searchsorted(anchors, anchors[-1]))
        if last_group_start or (
            buffer and buffer[-1]["anchor"][-1].as_py() != anchors[0]
        ):
            yield pa.concat_batches([*buffer, chunk[:last_group_start]])
            buffer = []
        buffer.append(chunk[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)
