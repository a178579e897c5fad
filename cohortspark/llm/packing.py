"""Pack tokenized documents into training sequences using multiway differencing (Karmarkar and Karp, 1982).

Each task tokenizes its documents and packs them one pool at a time. A pool fills about a thousand sequences, so the
overhead of one partially filled sequence is negligible, and tokens are never shuffled.
"""

import heapq
import math
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cohortspark.llm.corpus import PassthroughColumns
from cohortspark.llm.texts import Texts, lengths_to_offsets, iter_chunk_slices
from cohortspark.llm.tokenizing import ID_TYPE, Encoder
from cohortspark.operators.partitions import repartition_small_input

SEQUENCES_SCHEMA = (
    "sequence_id long, n_tokens long, ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)

_BATCH_BYTES = 2**20


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing."""

    capacity: int = 2048
    end_id: int = 1
    """The EOS token id appended to every document."""
    max_padding: float = 0.005
    """Target padding ratio. Documents that fit in one sequence are split only as needed to stay near it."""
    pool_tokens: int = 2**21

    def __post_init__(self):
        if self.capacity < 1 or not 0 < self.max_padding < 1:
            raise ValueError(
                "The capacity must be positive, and the share of padding between 0 and 1."
            )


class Piece(NamedTuple):
    """A slice of a document in the pool: ``length`` tokens starting at token ``start``."""

    doc: int
    start: int
    length: int


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    config: PackingConfig = PackingConfig(),
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenize and pack documents into one row per sequence: ``sequence_id``, ``n_tokens``, ``ids`` and ``pieces``.

    ``ids`` holds unpadded little-endian uint32 token ids. Each piece covers ``length`` of the ``doc_tokens`` tokens
    in ``doc_id``, beginning at ``start`` in the document and at ``offset`` in the sequence. ``tokenizer_file`` is a
    ``tokenizers`` file in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``) and is only needed on the driver. Sequence
    ids are unique but not consecutive. Rows are sorted within each partition so that task retries are deterministic.

    Null or empty text produces only the EOS token, and long texts are split across sequences. Every row is packed,
    including duplicates and rows with a null id. Empty input returns no rows, and other columns are ignored.
    """
    path = Path(
        os.environ.get("TOKENIZER_DIR", "") if tokenizer_dir is None else tokenizer_dir,
        tokenizer_file,
    )
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 33
        for pool in _iter_token_pools(batches, tokenizer_json.value, config):
            sequences = _pack_pool(*pool, config, next_id)
            next_id += len(sequences)
            yield sequences
        # The Python worker is reused after the task ends, and Arrow would otherwise retain its buffers.
        pa.default_memory_pool().release_unused()

    texts = PassthroughColumns(docs, "doc_id", "text").rows
    texts = texts.selectExpr(
        "bigint(doc_id) AS doc_id", "binary(make_valid_utf8(text)) AS text"
    )
    return (
        repartition_small_input(texts)
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_partition, SEQUENCES_SCHEMA)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``sequence_id`` and its slice of ``ids``."""
    piece_tokens = f"substr(ids, int({ID_TYPE.itemsize} * offset + 1), int({ID_TYPE.itemsize} * length)) AS ids"
    return sequences.selectExpr("sequence_id", "ids", "inline(pieces)").selectExpr(
        "* EXCEPT (ids)", piece_tokens
    )


def difference(lengths: Sequence[int], n_windows: int) -> list[tuple[int, list[int]]]:
    """Partition pieces into at most ``n_windows`` balanced windows, and return each window's load and piece indices.

    Each piece starts as its own partial partition. The two partitions with the largest spread between maximum and
    minimum load are merged, pairing the heaviest windows with the lightest, until one remains. Each partition is
    stored as a heap of its non-empty windows, so a merge takes only one step per window on the smaller side.
    """
    partitions = [
        (-length, piece, length, [(length, [piece])])
        for piece, length in enumerate(lengths)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        top_two = heapq.heappop(partitions), heapq.heappop(partitions)
        (_, _, _, smaller), (_, tiebreaker, max_load, windows) = sorted(
            top_two, key=lambda partition: len(partition[3])
        )
        smaller.sort(reverse=True)
        for i in range(n_windows - len(windows), len(smaller)):
            load, pieces = heapq.heappop(windows)
            pieces += smaller[i][1]
            smaller[i] = load + smaller[i][0], pieces
        for window in smaller:
            heapq.heappush(windows, window)
        max_load = max(max_load, max(smaller)[0])
        min_load = windows[0][0] if len(windows) == n_windows else 0
        heapq.heappush(partitions, (min_load - max_load, tiebreaker, max_load, windows))
    return partitions[0][3] if partitions else []


def plan_windows(doc_tokens: Sequence[int], config: PackingConfig) -> list[list[Piece]]:
    """Assign document pieces to windows so that every token appears exactly once and no window exceeds capacity.

    Differencing starts with the minimum number of windows and retries with more whenever one overflows. Once adding
    windows would exceed the padding limit, the remaining overflow is split off and moved to windows with free space.
    """
    capacity, full_windows, pieces = config.capacity, [], []
    for doc, n_tokens in enumerate(doc_tokens):
        remainder = n_tokens % capacity
        full_windows += [
            [Piece(doc, start, capacity)]
            for start in range(0, n_tokens - remainder, capacity)
        ]
        pieces += [Piece(doc, n_tokens - remainder, remainder)] if remainder else []
    n_windows = math.ceil(sum(doc_tokens) / capacity) - len(full_windows)
    max_windows = math.ceil(
        sum(doc_tokens) / capacity / (1 - config.max_padding)
    ) - len(full_windows)

    while True:
        windows = difference([piece.length for piece in pieces], n_windows)
        excess = sum(max(load - capacity, 0) for load, _ in windows)
        if not excess or n_windows == max_windows:
            return full_windows + _redistribute_overflow(
                [[pieces[i] for i in indices] for _, indices in windows], capacity
            )
        n_windows = min(max_windows, n_windows + math.ceil(excess / capacity))


def _redistribute_overflow(
    windows: list[list[Piece]], capacity: int
) -> list[list[Piece]]:
    """Trim each window's overflow from its longest piece and move it, longest first, to the least-loaded windows."""
    overflow, loads = [], []
    for index, window in enumerate(windows):
        load = sum(piece.length for piece in window)
        window.sort(key=attrgetter("length"))
        while load > capacity:
            doc, start, length = window.pop()
            n_trimmed = min(length, load - capacity)
            window += (
                [Piece(doc, start, length - n_trimmed)] if n_trimmed < length else []
            )
            overflow.append(Piece(doc, start + length - n_trimmed, n_trimmed))
            load -= n_trimmed
        heapq.heappush(loads, (load, index))
    for doc, start, length in sorted(overflow, key=attrgetter("length"), reverse=True):
        while length:
            load, index = loads[0]
            n_moved = min(length, capacity - load)
            windows[index].append(Piece(doc, start, n_moved))
            heapq.heapreplace(loads, (load + n_moved, index))
            start, length = start + n_moved, length - n_moved
    return [sorted(window) for window in windows]


def _iter_token_pools(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str, config: PackingConfig
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield document ids, token ids and token counts in pools of roughly ``pool_tokens`` tokens."""
    encoder, buffer = None, []

    def flush_buffer() -> tuple[pa.Array, np.ndarray, np.ndarray]:
        doc_ids, ids, counts = zip(*buffer, strict=True)
        buffer.clear()
        return pa.concat_arrays(doc_ids), np.concatenate(ids), np.concatenate(counts)

    for texts in (
        batch[chunk]
        for batch in batches
        if len(batch)
        for chunk in iter_chunk_slices(batch["text"], _BATCH_BYTES)
    ):
        encoder = encoder or Encoder(tokenizer_json)
        ids, bounds = encoder.encode(texts["text"])
        buffer.append(
            (
                texts["doc_id"],
                np.insert(ids, bounds[1:], config.end_id),
                np.diff(bounds) + 1,
            )
        )
        if sum(len(ids) for _, ids, _ in buffer) >= config.pool_tokens:
            yield flush_buffer()
    if buffer:
        yield flush_buffer()


def _pack_pool(
    doc_ids: pa.Array,
    ids: np.ndarray,
    counts: np.ndarray,
    config: PackingConfig,
    first_id: int,
) -> pa.RecordBatch:
    """Pack one pool into a ``SEQUENCES_SCHEMA`` record batch, with sequence ids starting at ``first_id``."""
    windows = plan_windows(counts.tolist(), config)
    docs, starts, lengths = np.array(
        [piece for window in windows for piece in window]
    ).T.copy()
    list_offsets = lengths_to_offsets([len(window) for window in windows])
    token_offsets = lengths_to_offsets(lengths)
    bounds = token_offsets[list_offsets]
    offsets = token_offsets[:-1] - np.repeat(bounds[:-1], np.diff(list_offsets))
    fields = [doc_ids.take(docs), starts, lengths, counts[docs], offsets]
    pieces = pa.StructArray.from_arrays(
        fields, ["doc_id", "start", "length", "doc_tokens", "offset"]
    )
    source_ranges = zip(
        (lengths_to_offsets(counts)[docs] + starts).tolist(),
        lengths.tolist(),
        strict=True,
    )
    packed = np.concatenate(
        [ids[start : start + length] for start, length in source_ranges]
    )
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(len(windows)),
            "n_tokens": np.diff(bounds),
            "ids": Texts(packed.view(np.uint8), bounds * ID_TYPE.itemsize).to_arrow(),
            "pieces": pa.ListArray.from_arrays(list_offsets.astype(np.int32), pieces),
        }
    )
