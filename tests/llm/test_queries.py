"""Test the named queries on the sample tables against SQL or brute-force references."""

import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from cohortspark.llm import queries
from tests.compare import assert_same_rows, open_duckdb
from tests.llm.corpora import flag_duplicate_windows, find_spans, split_words
from tests.llm.test_mixing import reference_targets
from tests.llm.test_packing import both_encoders
from tests.llm.test_quality import reference_statistics
from tests.llm.test_simhash import reference_groups


@pytest.fixture(scope="module")
def docs(medium_trial):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{medium_trial}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def texts(docs):
    return {doc_id: row["text"] or "" for doc_id, row in docs.items()}


@pytest.mark.parametrize("name", ["nearest_embeddings", "repeated_words"])
def test_query_matches_reference_sql(spark, medium_trial, name):
    expected = open_duckdb(medium_trial).sql(getattr(queries, f"{name.upper()}_SQL"))
    assert_same_rows(
        getattr(queries, name)(spark, medium_trial), expected.to_arrow_table()
    )


def test_shards_with_multiple_distinct_texts_are_balanced(spark, medium_trial, texts):
    rows = queries.balanced_shards(spark, medium_trial).collect()
    shards = defaultdict(list)
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    shard_sizes = [
        sum(row.size for row in shard_rows)
        for shard_rows in shards.values()
        if len({row.text_crc32 for row in shard_rows}) > 1
    ]
    assert sorted(shards) == list(range(40)) and max(shard_sizes) < 1.01 * min(
        shard_sizes
    )


def test_repeated_bytes_match_brute_force(spark, medium_trial, texts):
    encoded_texts = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = []
    for doc_id, flags in flag_duplicate_windows(encoded_texts, 100).items():
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(encoded_texts[doc_id], flags, strict=True)
            if not is_duplicate
        )
        expected.append(
            (
                doc_id,
                len(flags),
                sum(flags),
                len(find_spans(flags)),
                sha256(deduplicated).hexdigest(),
            )
        )
    assert sorted(queries.repeated_bytes(spark, medium_trial).collect()) == expected


def test_quality_statistics_match_brute_force(spark, medium_trial, texts):
    rows = queries.document_quality(spark, medium_trial).collect()
    assert sorted(row[:6] for row in rows) == sorted(
        (doc_id, *reference_statistics(text)) for doc_id, text in texts.items()
    )


def test_each_source_is_within_half_a_document_of_its_target(spark, medium_trial, docs):
    rows = queries.source_mix(spark, medium_trial).collect()
    rows_by_source = defaultdict(list)
    assert sorted(row[:2] for row in rows) == sorted(
        (doc_id, len(split_words(doc["text"]))) for doc_id, doc in docs.items()
    )
    for row in rows:
        rows_by_source[docs[row.doc_id]["source"]].append(row)
    sorted_sources = sorted(rows_by_source, key=lambda source: (source is None, source))
    sizes = {
        source: sum(row.size for row in rows_by_source[source])
        for source in sorted_sources
    }
    targets = reference_targets(
        sizes,
        {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)},
        1.5,
        2,
    )
    for source, source_rows in rows_by_source.items():
        assert all(
            row[2:4] == (sizes[source], pytest.approx(targets[source]))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2
        )


def test_near_duplicates_match_brute_force(spark, medium_trial, texts):
    fingerprints, groups = reference_groups(texts.items())
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(group))
        for group in groups
        for doc_id in group
    ]
    assert sorted(queries.near_duplicates(spark, medium_trial).collect()) == sorted(
        expected
    )


def test_packed_pieces_match_tokenizer_ids_within_padding_limit(
    spark, medium_trial, texts
):
    encodings = both_encoders(queries.VOCABULARY)[1].encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    token_ids_by_doc = {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(texts, encodings, strict=True)
    }
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for row in sorted(queries.packed_pieces(spark, medium_trial).collect()):
        token_ids = token_ids_by_doc[row.doc_id]
        assert (row.start, row.doc_tokens) == (doc_offsets[row.doc_id], len(token_ids))
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.start :][: row.length].tobytes()
        )
        doc_offsets[row.doc_id] += row.length
        sequence_lengths[row.sequence_id] += row.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert max(
        sequence_lengths.values()
    ) == 2048 and sequence_lengths.total() > 0.98 * 2048 * len(sequence_lengths)


def test_identifies_languages_of_held_out_documents(spark, medium_trial):
    labels = spark.read.parquet(f"{medium_trial}/documents.parquet").select(
        "doc_id", "lang"
    )
    rows = (
        queries.document_languages(spark, medium_trial)
        .join(labels, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert 200 < len(rows) < 300
    assert (
        np.mean([row.lang_pred == row.lang and not row.rejected for row in rows]) > 0.98
    )


def test_quality_predictions_match_held_out_labels(spark, medium_trial):
    labels = spark.read.parquet(f"{medium_trial}/labels.parquet").selectExpr(
        "doc_id", "quality = 1 AS is_good"
    )
    rows = (
        queries.document_quality(spark, medium_trial)
        .join(labels, "doc_id")
        .filter("NOT base_failed")
        .collect()
    )
    assert np.mean([row.kept for row in rows if row.is_good]) > 0.98
    assert np.mean([row.kept for row in rows if not row.is_good]) < 0.1
