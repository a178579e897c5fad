"""Test sequence packing with a token ID round trip and a dense Karmarkar-Karp differencing reference."""

import heapq
import math
import os
import random
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortspark.llm.packing import (
    PackingConfig,
    difference,
    pack_documents,
    explode_pieces,
    plan_windows,
)
from cohortspark.llm.queries import VOCABULARY
from cohortspark.llm.tokenizing import Encoder
from tests.llm.corpora import documents, make_duplicate_documents

FRAGMENTS = [
    *"ab.,!' \n\t\r1é\xa0　\x85\x1c я語😀",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
    "...",
    "the",
]


@cache
def both_encoders(vocabulary):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], vocabulary).read_text(
        encoding="utf-8"
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@pytest.mark.parametrize("vocabulary", [VOCABULARY, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=400)
@example(["a\n\n<|endoftext|> b", "", "it's, <|", "endoftext|>"])
@example(["\n\n", "a\n", "\n", "b"])
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(vocabulary, texts):
    encoder, tokenizer = both_encoders(vocabulary)
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("n_windows", [1, 2, 3, 7, 20])
def test_differencing_matches_dense_reference(n_windows):
    lengths = random.Random(n_windows).sample(range(1, 10**9), 60)
    heap = [(-length, [length] + [0] * (n_windows - 1)) for length in lengths]
    heapq.heapify(heap)
    while len(heap) > 1:
        merged = [
            a + b
            for a, b in zip(
                sorted(heapq.heappop(heap)[1]), sorted(heapq.heappop(heap)[1])[::-1]
            )
        ]
        heapq.heappush(heap, (min(merged) - max(merged), merged))
    windows = difference(lengths, n_windows)
    assert sorted(load for load, _ in windows) == sorted(heap[0][1])
    assert all(
        load == sum(lengths[piece] for piece in pieces) for load, pieces in windows
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 70), min_size=1, max_size=60), st.integers(1, 32))
def test_packs_each_token_exactly_once_within_padding_limit(doc_lengths, capacity):
    windows = plan_windows(doc_lengths, PackingConfig(capacity, max_padding=0.05))
    tokens = [
        (doc, start + offset)
        for window in windows
        for doc, start, length in window
        for offset in range(length)
    ]
    assert sorted(tokens) == [
        (doc, position)
        for doc, n_tokens in enumerate(doc_lengths)
        for position in range(n_tokens)
    ]
    assert max(sum(length for _, _, length in window) for window in windows) <= capacity
    assert len(windows) <= math.ceil(sum(doc_lengths) / capacity / 0.95)


def test_prefers_adding_windows_to_splitting_documents():
    assert sorted(plan_windows([6, 6, 6], PackingConfig(10, max_padding=0.5))) == [
        [(0, 0, 6)],
        [(1, 0, 6)],
        [(2, 0, 6)],
    ]
    assert len(plan_windows([1100] * 1000, PackingConfig())) <= 540


def test_packing_round_trip_preserves_document_tokens(spark):
    rows = make_duplicate_documents()
    tokenizer = both_encoders(VOCABULARY)[1]
    sequences = pack_documents(
        documents(spark, rows),
        VOCABULARY,
        PackingConfig(capacity=512, pool_tokens=20_000),
    )
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, len(token_ids), position, token)
            for position, token in enumerate(token_ids)
        )

    actual = Counter()
    sequence_lengths = defaultdict(int)
    for piece in sorted(
        explode_pieces(sequences).collect(), key=lambda piece: piece.offset
    ):
        token_ids = np.frombuffer(piece.ids, "<u4").tolist()
        actual.update(
            (piece.doc_id, piece.doc_tokens, position, token)
            for position, token in enumerate(token_ids, piece.start)
        )
        assert (piece.offset, piece.length) == (
            sequence_lengths[piece.sequence_id],
            len(token_ids),
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert actual == expected
    assert sequence_lengths == {
        row.sequence_id: row.n_tokens for row in sequences.collect()
    }
    assert max(
        sequence_lengths.values()
    ) == 512 and expected.total() > 0.98 * 512 * len(sequence_lengths)


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(documents(spark, []), VOCABULARY).collect() == []
