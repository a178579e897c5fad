"""Test SimHash near-duplicate groups against pure-Python fingerprints and all-pairs Hamming distances."""

import random
from itertools import combinations

import pytest
import xxhash

from cohortspark.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)
from cohortspark.session import create_small_dataframe
from tests.llm.corpora import (
    documents,
    generate_text,
    make_duplicate_documents,
    split_words,
)

ALL_BITS = 2**64 - 1


def reference_fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def partition(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {frozenset(component) for component in components.values()}


@pytest.fixture(scope="module")
def rows():
    long_text = generate_text(random.Random(5), 2000)
    near_duplicates = [
        (1000 + i, long_text.upper().replace("É", "é")[: len(long_text) - 25 * i])
        for i in range(12)
    ]
    short_docs = [(1100, "Two Words"), (1101, "two\twords"), (1102, "É"), (1103, "é")]
    return [
        *make_duplicate_documents(),
        (999, long_text),
        *near_duplicates,
        *short_docs,
    ]


def reference_groups(rows):
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return fingerprints, partition(fingerprints, edges)


def test_groups_match_brute_force(either_session, rows):
    fingerprints, groups = reference_groups(rows)
    expected_component_ids = {
        doc_id: min(group - {None}, default=None)
        for group in groups
        for doc_id in group
    }
    result = near_duplicate_groups(documents(either_session, rows)).collect()
    assert len(result) == len(rows) and any(
        len({fingerprints[doc_id] for doc_id in group}) > 2 for group in groups
    )
    for doc_id, fingerprint, component_id in result:
        assert (fingerprint & ALL_BITS, component_id) == (
            fingerprints[doc_id],
            expected_component_ids[doc_id],
        )


def test_deduplication_keeps_one_row_per_group(spark, rows):
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    expected = [
        min(group - {None}, default=None) for group in reference_groups(rows)[1]
    ]
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == sorted(
        expected, key=str
    )


@pytest.mark.parametrize(
    ("max_distance", "bucket_rows"), [(0, 1), (1, 8), (2, 24), (3, 1000)]
)
def test_splitting_skewed_buckets_preserves_connected_components(
    spark, max_distance, bucket_rows
):
    rng = random.Random(max_distance)
    centres = [rng.getrandbits(64) for _ in range(2)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        for _ in range(500)
    )
    fingerprints = {(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks}
    expected_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    ]
    df = create_small_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = find_near_duplicate_edges(df, max_distance, bucket_rows).collect()
    assert partition(fingerprints, edges) == partition(fingerprints, expected_edges)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
