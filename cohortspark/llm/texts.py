"""Vectorized text operations on flat NumPy buffers, avoiding per-byte and per-word Python loops within a task."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 0x20
CHUNK_BYTES = 2**18
GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_gaps(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal ranges in ``[0, size)`` not covered by the given ranges."""
    order = np.argsort(starts, kind="stable")
    order = order[starts[order] < ends[order]]
    gap_starts = np.concatenate([[0], np.maximum.accumulate(ends[order])])
    gap_ends = np.append(starts[order], size)
    return gap_starts[gap_starts < gap_ends], gap_ends[gap_starts < gap_ends]


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == SPACE) | ((data >= 0x09) & (data <= 0x0D))


def iter_chunk_slices(
    column: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices with about ``chunk_bytes`` of text each, so working memory does not grow with batch size."""
    byte_offsets = lengths_to_offsets(pc.binary_length(column).fill_null(0).to_numpy())[
        :-1
    ]
    chunk_starts = np.flatnonzero(np.diff(byte_offsets // chunk_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *chunk_starts.tolist(), len(column)])
    )


class Texts(NamedTuple):
    """Texts as sequences of bytes. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of an Arrow string or binary column. Null text counts as empty."""
        column = column.cast(pa.large_binary())
        column = column.fill_null(b"") if column.null_count else column
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def names(self) -> np.ndarray:
        """Return the byte values, which serve as position-independent ids."""
        return self.data

    def take(self, starts: np.ndarray, lengths: np.ndarray) -> "Texts":
        """Extract each byte range as a separate text."""
        data = self.data.tobytes()
        spans = zip(starts.tolist(), (starts + lengths).tolist(), strict=True)
        return Texts(
            np.frombuffer(
                b"".join([data[start:end] for start, end in spans]), np.uint8
            ),
            lengths_to_offsets(lengths),
        )

    def without(self, starts: np.ndarray, lengths: np.ndarray) -> "Texts":
        """Return the texts with the given byte ranges removed. Ranges must be sorted, disjoint and not span texts."""
        run_lengths = np.diff(
            np.column_stack([starts, starts + lengths]).ravel(),
            prepend=0,
            append=len(self.data),
        )
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        return Texts(
            self.data[keep_mask],
            self.bounds
            - lengths_to_offsets(lengths)[np.searchsorted(starts, self.bounds)],
        )

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary column."""
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int32)),
            pa.py_buffer(np.ascontiguousarray(self.data)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.bounds) - 1, buffers)


class Words(NamedTuple):
    """Texts as sequences of words. Text ``i`` contains the words in the range ``[bounds[i], bounds[i + 1])``.

    Word ``j`` is ``data[edges[j]:edges[j + 1]]``, including one trailing space regardless of the original delimiter.
    It starts at byte offset ``origins[j]`` in the source ``Texts``.
    """

    data: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Words":
        """Split an Arrow string or binary column into words. Null text has no words."""
        texts = Texts.of(column)
        padded = np.insert(texts.data, texts.bounds[1:], SPACE)
        in_word = ~is_space(padded)
        prev_in_word = np.roll(in_word, 1)
        word_starts = np.flatnonzero(in_word & ~prev_in_word)
        bounds = np.searchsorted(
            word_starts, texts.bounds + np.arange(len(texts.bounds))
        )
        data = np.where(in_word, padded, np.uint8(SPACE))[in_word | prev_in_word]
        word_offsets = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
        return cls(
            data,
            word_offsets,
            bounds,
            word_starts - np.repeat(np.arange(len(column)), np.diff(bounds)),
        )

    def names(self) -> np.ndarray:
        """Return a position-independent 64-bit hash of each word."""
        lengths = np.diff(self.edges)
        n_blocks = (lengths + 7) // 8
        block_offsets = 8 * expand_ranges(0, n_blocks)
        padded = np.append(self.data, np.zeros(8, np.uint8))
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=1)[
            np.repeat(self.edges[:-1], n_blocks) + block_offsets
        ]
        excess_bytes = np.maximum(block_offsets + 8 - np.repeat(lengths, n_blocks), 0)
        block_hashes = mix64(
            (blocks << (8 * excess_bytes).astype(np.uint64))
            + block_offsets.astype(np.uint64) * GOLDEN_GAMMA
        )
        return np.diff(
            np.cumsum(block_hashes)[np.cumsum(n_blocks) - 1], prepend=np.uint64(0)
        )

    def take(self, starts: np.ndarray, lengths: np.ndarray) -> Texts:
        """Extract each word range as a separate text."""
        byte_starts = self.edges[starts]
        return Texts(self.data, self.edges).take(
            byte_starts, self.edges[starts + lengths] - byte_starts
        )
