"""Find maximal repeats in a batch of segments with an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cohortspark.llm.texts import Texts, lengths_to_offsets, expand_ranges


class SuffixArray(NamedTuple):
    """Suffixes in lexicographic order."""

    texts: np.ndarray
    offsets: np.ndarray
    common: np.ndarray
    """The length of the longest common prefix (LCP) of each suffix and the previous one."""
    preceding: np.ndarray
    """The byte preceding each suffix, or a unique sentinel if the suffix starts at the beginning of its text."""


class Repeats(NamedTuple):
    """One entry per occurrence of each maximal repeat, sorted by group and then by position."""

    groups: np.ndarray
    lengths: np.ndarray
    texts: np.ndarray
    offsets: np.ndarray


def build_enhanced_suffix_array(segments: Texts, min_length: int) -> SuffixArray:
    """Sort the suffixes of at least ``min_length`` bytes. Segments are short, so whole suffixes serve as sort keys."""
    segment_lengths = np.diff(segments.bounds)
    n_suffixes = np.maximum(segment_lengths - min_length + 1, 0)
    text_indices, offsets = np.repeat(
        np.arange(len(segment_lengths)), n_suffixes
    ), expand_ranges(0, n_suffixes)
    positions, lengths = segments.bounds[text_indices] + offsets, (
        segment_lengths[text_indices] - offsets
    ).astype(np.int32)

    # Zero-pad each key and append its length, so a suffix sorts before any longer suffix that has it as a prefix.
    key_width = int(segment_lengths.max(initial=0)) + 4
    keys = sliding_window_view(
        np.append(segments.data, np.zeros(key_width, np.uint8)), key_width
    )[positions]
    keys &= sliding_window_view(np.repeat(np.uint8([0xFF, 0]), key_width), key_width)[
        key_width - lengths
    ]
    keys[:, -4:] = lengths.astype(">u4").view(np.uint8).reshape(-1, 4)
    order = np.argsort(keys.view(f"S{key_width}").ravel(), kind="stable")
    keys, text_indices, offsets, positions, lengths = (
        array[order] for array in (keys, text_indices, offsets, positions, lengths)
    )

    mismatches = keys[1:] != keys[:-1]
    mismatches[:, -1] = True
    lcp = np.zeros(len(order), np.int64)
    lcp[1:] = np.minimum(
        mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
    )
    return SuffixArray(
        text_indices,
        offsets,
        lcp,
        np.where(offsets > 0, segments.data[positions - 1], 256 + text_indices),
    )


def find_maximal_repeats(segments: Texts, min_length: int) -> Repeats:
    """Find repeats of at least ``min_length`` bytes that cannot be extended either way without losing an occurrence."""
    suffixes = build_enhanced_suffix_array(segments, min_length)
    lcp = np.where(suffixes.common >= min_length, suffixes.common, 0)
    preceding_differs = (suffixes.preceding != np.roll(suffixes.preceding, 1)) & (
        lcp > 0
    )

    # Skip subtrees whose suffixes all have the same preceding byte, since they contain no left-diverse intervals.
    subtree_ids = np.cumsum(lcp == 0)
    candidates = np.flatnonzero(np.isin(subtree_ids, subtree_ids[preceding_differs]))
    intervals = _left_diverse_intervals(
        lcp[candidates].tolist(),
        lengths_to_offsets(preceding_differs[candidates]).tolist(),
    )
    lengths, starts, sizes = np.array(list(intervals), np.int64).reshape(-1, 3).T

    members = candidates[expand_ranges(starts, sizes)]
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    members = members[
        np.lexsort((suffixes.offsets[members], suffixes.texts[members], group_ids))
    ]
    return Repeats(
        group_ids,
        lengths[group_ids],
        suffixes.texts[members],
        suffixes.offsets[members],
    )


def count_window_occurrences(segments: Texts, window_length: int) -> np.ndarray:
    """Return the occurrence count of each sliding window of ``window_length`` bytes, ordered by position."""
    suffixes = build_enhanced_suffix_array(segments, window_length)
    subtree_ids = np.cumsum(suffixes.common < window_length)
    return np.bincount(subtree_ids)[subtree_ids][
        np.lexsort((suffixes.offsets, suffixes.texts))
    ]


def _left_diverse_intervals(
    lcp: list[int], cumulative_changes: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Traverse the LCP interval tree bottom-up, yielding (prefix length, start index, size) per left-diverse interval.

    Every interval is a right-maximal repeat. It is also left-maximal if it is left-diverse, meaning that its
    suffixes do not all have the same preceding byte.
    """
    stack = [(0, 0)]
    for end, current_lcp in enumerate([*lcp[1:], 0], start=1):
        start = end - 1
        while current_lcp < stack[-1][0]:
            length, start = stack.pop()
            if cumulative_changes[end] > cumulative_changes[start + 1]:
                yield length, start, end - start
        if current_lcp > stack[-1][0]:
            stack.append((current_lcp, start))
