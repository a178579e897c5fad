"""Test word sequence deduplication against a brute-force set of all sliding windows."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortspark.llm.recompression import (
    MAX_GROUP_WINDOWS,
    interior_symbols,
    remove_repeated_words,
    without_repeated_words,
)
from cohortspark.llm.texts import Words, mix64
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    flag_duplicate_windows,
    documents,
    generate_text,
    make_duplicate_documents,
    find_spans,
    split_words,
)


@given(
    st.lists(
        st.none() | st.text("ab é\xa0\t\n\x0b", max_size=30), min_size=1, max_size=4
    )
)
def test_words_are_split_and_hashed_by_content(texts):
    words = Words.of(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in split_words(text)]
    assert words.data.tobytes().decode() == "".join(f"{word} " for word in expected)
    assert np.diff(words.bounds).tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.names(), strict=True)))
        == len(set(expected))
        == len(set(words.names()))
    )


@pytest.mark.parametrize(
    ("n_letters", "window"),
    [(2, 1), (2, 5), (2, 12), (3, 8), (2, 20), (50, 20), (50, 50)],
)
def test_identical_windows_share_an_anchor_regardless_of_context(n_letters, window):
    rng = np.random.default_rng(window)
    base_tokens = rng.integers(0, n_letters, 300)
    chunks = [
        np.tile(base_tokens[start:][: rng.integers(1, 90)], rng.integers(1, 4))
        for start in rng.integers(0, 300, 500)
    ]
    tokens = np.concatenate(chunks)
    anchor_by_window = {}
    anchors, _ = interior_symbols(mix64(tokens.astype(np.uint64) + 1), window)
    for start, anchor in enumerate(anchors):
        assert (
            anchor_by_window.setdefault(
                tokens[start : start + window].tobytes(), anchor
            )
            == anchor
        )
    assert len(anchor_by_window) < 0.8 * len(anchors)


def test_most_adjacent_windows_share_an_anchor():
    anchors, _ = interior_symbols(mix64(np.arange(1, 10_000, dtype=np.uint64)), 20)
    assert len(set(anchors)) < len(anchors) / 6


@pytest.mark.parametrize(
    ("window", "group_windows"),
    [(20, MAX_GROUP_WINDOWS), (20, 12), (3, MAX_GROUP_WINDOWS)],
)
def test_deduplication_matches_brute_force(crowded, window, group_windows):
    rows = make_duplicate_documents()
    duplicate_flags = flag_duplicate_windows(
        {doc_id: tuple(split_words(text)) for doc_id, text in rows}, window
    )
    result = remove_repeated_words(
        documents(crowded, rows), window, group_windows
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        flags = duplicate_flags[row.doc_id]
        assert (row.n_words, list(map(tuple, row.removed))) == (
            len(flags),
            find_spans(flags),
        )
        assert split_words(row.kept_text) == [
            word
            for word, is_duplicate in zip(split_words(row.text), flags)
            if not is_duplicate
        ]
        assert any(flags) or row.kept_text == (row.text or "")
        assert [row[name] for name in CONFLICTING_COLUMNS] == CONFLICTING_COLUMNS


def test_deduplication_preserves_whitespace_and_drops_fully_duplicated_documents(spark):
    passage = generate_text(random.Random(4), 25)
    rows = [
        (1, passage, 7),
        (2, f"Title\n\n{passage}\nThe  end", 0),
        (3, f" {passage}", 0),
    ]
    rows += [(4, None, None), (5, "", 0)]
    docs = documents(spark, rows, ", n_chars long")
    result = without_repeated_words(docs)
    assert result.dtypes == docs.dtypes
    assert sorted(row[:3] for row in result.collect()) == [
        rows[0],
        (2, "Title\n\nThe  end", 15),
        rows[3],
        rows[4],
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_words(documents(spark, [])).collect() == []
