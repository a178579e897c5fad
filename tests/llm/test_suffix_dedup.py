"""Test byte-level substring deduplication against brute-force enumeration of windows and substrings."""

import os
import random
from collections import defaultdict
from functools import partial

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortspark.llm.corpus import PassthroughColumns, with_document_key
from cohortspark.llm.segments import WindowSearch, find_segments, minimizers
from cohortspark.llm.suffix_array import find_maximal_repeats
from cohortspark.llm.suffix_dedup import (
    MAX_GROUP_BYTES,
    remove_repeated_bytes,
    find_repeat_groups,
)
from cohortspark.llm.texts import Texts
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    flag_duplicate_windows,
    documents,
    generate_text,
    make_duplicate_documents,
    find_spans,
)


@given(
    st.lists(st.lists(st.sampled_from(b"\0a\xff"), max_size=12).map(bytes), max_size=4),
    st.integers(1, 3),
)
def test_maximal_repeats_and_occurrences_match_brute_force(texts, min_length):
    substring_index = defaultdict(list)
    for text_id, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                substring_index[text[start:end]].append(
                    (
                        text_id,
                        start,
                        text[:start][-1:] or text_id,
                        text[end:][:1] or text_id,
                    )
                )
    expected = {
        repeat: [occurrence[:2] for occurrence in occurrences]
        for repeat, occurrences in substring_index.items()
        if len({occurrence[2] for occurrence in occurrences}) > 1
        and len({occurrence[3] for occurrence in occurrences}) > 1
    }
    groups = defaultdict(list)
    for _, length, text_id, start in zip(
        *find_maximal_repeats(Texts.of(pa.array(texts, pa.binary())), min_length)
    ):
        groups[texts[text_id][start : start + length]].append((text_id, start))
    assert groups == expected


@pytest.mark.parametrize(
    ("min_length", "group_bytes"),
    [(100, MAX_GROUP_BYTES), (100, 30_000), (1, MAX_GROUP_BYTES)],
)
def test_deduplication_matches_brute_force(spark, min_length, group_bytes):
    rows = make_duplicate_documents()
    duplicate_flags = flag_duplicate_windows(
        {doc_id: (text or "").encode() for doc_id, text in rows}, min_length
    )
    docs = documents(spark, rows)
    result = remove_repeated_bytes(docs, min_length, group_bytes)
    assert result.columns == [*docs.columns, "removed", "kept_bytes"]
    result = result.collect()
    assert len(result) == len(rows)
    for row in result:
        flags = duplicate_flags[row.doc_id]
        assert list(map(tuple, row.removed)) == find_spans(flags)
        assert row.kept_bytes == bytes(
            byte
            for byte, is_duplicate in zip((row.text or "").encode(), flags)
            if not is_duplicate
        )
        assert [row[name] for name in CONFLICTING_COLUMNS] == CONFLICTING_COLUMNS


def test_repeat_groups_are_maximal_and_include_all_occurrences(spark):
    rng = random.Random(5)
    prefix, middle, suffix = (generate_text(rng, n_words) for n_words in (30, 900, 30))
    rows = [
        *make_duplicate_documents(),
        (700, f"{prefix} {middle} {suffix}"),
        (701, f"{prefix} {middle} {suffix}"),
        (702, middle),
    ]
    texts = {doc_id: (text or "").encode() for doc_id, text in rows}
    window_index = defaultdict(list)
    for doc_id in sorted(texts, key=lambda doc_id: (doc_id is None, doc_id)):
        for start in range(len(texts[doc_id]) - 99):
            window_index[texts[doc_id][start : start + 100]].append((doc_id, start))
    expected = set()
    for occurrences in (
        occurrences for occurrences in window_index.values() if len(occurrences) > 1
    ):
        left_length = len(
            os.path.commonprefix(
                [texts[doc_id][:start][::-1] for doc_id, start in occurrences]
            )
        )
        right_length = len(
            os.path.commonprefix(
                [texts[doc_id][start:] for doc_id, start in occurrences]
            )
        )
        expected.update(
            (
                occurrences[0][0],
                occurrences[0][1] - left_length,
                left_length + right_length,
                doc_id,
                start - left_length,
            )
            for doc_id, start in occurrences
        )
    groups = find_repeat_groups(documents(spark, rows)).collect()
    assert len(groups) == len(expected) and set(map(tuple, groups)) == expected


def test_shared_boilerplate_does_not_cause_group_skew(spark):
    rng = random.Random(2)
    boilerplate = generate_text(rng, 12)
    docs = documents(
        spark,
        [
            (doc_id, f"{generate_text(rng, 20)} {boilerplate} {generate_text(rng, 20)}")
            for doc_id in range(300)
        ],
    )
    search = WindowSearch(
        Texts.of, 100, partial(minimizers, share=0.32), group_windows=500
    )
    segments = find_segments(
        with_document_key(PassthroughColumns(docs, "doc_id", "text").rows), search
    )
    assert (
        max(
            n_windows
            for _, n_windows in segments.distinct.groupBy("anchor")
            .sum("n_windows")
            .collect()
        )
        <= 500
    )


def test_deduplicates_passage_across_distinct_texts_with_same_id(spark):
    passage = generate_text(random.Random(3), 40)
    result = remove_repeated_bytes(
        documents(spark, [(1, f"<{passage}>"), (1, f"({passage})")])
    ).collect()
    assert sorted(len(row.kept_bytes) for row in result) == [
        2,
        len(passage.encode()) + 2,
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_repeated_bytes(documents(spark, [])).collect()
        == find_repeat_groups(documents(spark, [])).collect()
        == []
    )
