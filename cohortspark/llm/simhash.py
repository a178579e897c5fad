"""Near-duplicate detection using SimHash (Charikar, 2002) and pigeonhole blocking (Manku, Jain and Das Sarma, 2007).

If two fingerprints differ in at most ``d`` bits and are split into ``d + 1`` blocks, at least one block is identical.
Fingerprints are joined on each block, and candidate pairs are verified by Hamming distance. Oversized buckets are
recursively split in the same way on the remaining bits, which bounds bucket size without missing any matches.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from cohortspark.functions.sql_text import columns, quote_identifiers
from cohortspark.llm.corpus import DOCUMENT_KEY, PassthroughColumns, with_document_key
from cohortspark.llm.texts import (
    Words,
    lengths_to_offsets,
    iter_chunk_slices,
    expand_ranges,
)
from cohortspark.operators.components import (
    connected_components,
    local_connected_components,
)
from cohortspark.operators.joins import join_many_to_one, union_all
from cohortspark.operators.partitions import repartition_small_input
from cohortspark.scratch import MaterializedResult, materialize, materialize_with_count

MAX_BUCKET_ROWS = 256

_SEED = 42
_BLOCK_SHINGLES = 2**15


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (the smallest id in its component).

    Documents match if their fingerprints differ in at most ``max_distance`` bits, and are grouped transitively.
    See :func:`compute_simhashes` for null, empty and short texts; long texts are not truncated. Duplicate rows are
    preserved. Null ids are skipped when labeling a component, so one with only null ids has a null ``component_id``.
    Empty input returns no rows, and other columns are ignored.
    """
    fingerprinted = _fingerprint_documents(
        PassthroughColumns(docs, "doc_id", "text").rows, shingle_words
    )
    duplicate_groups = materialize(
        _groups(fingerprinted.rows, max_distance).filter("has_company")
    )
    joined_df = join_many_to_one(
        fingerprinted, duplicate_groups, ["fingerprint"], "left", spread_by="_id"
    )
    return joined_df.selectExpr(
        "doc_id", "fingerprint", "coalesce(component_id, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each of the :func:`near_duplicate_groups`, preserving all columns.

    Null ids sort last, and ties between rows with the same id are broken by hash.
    """
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    groups = _groups(
        _fingerprint_documents(passthrough.rows, shingle_words).rows, max_distance
    )
    canonical_keys = groups.select("first.*").distinct()
    row_hash_expr = f"xxhash64(string(struct({quote_identifiers(['doc_id', *passthrough.others])}, text IS NULL)))"
    row_number_expr = f"row_number() OVER (PARTITION BY {quote_identifiers(DOCUMENT_KEY)} ORDER BY {row_hash_expr}) AS _copy"
    deduplicated_df = (
        with_document_key(passthrough.rows)
        .selectExpr("*", row_number_expr)
        .filter("_copy = 1")
    )
    return passthrough.restore(deduplicated_df.join(canonical_keys, DOCUMENT_KEY))


def compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of the XXH64 hashes of its ASCII-lowercased shingles.

    A text with fewer than ``shingle_words`` words is one shingle. Null texts and texts with no words hash to 0.
    """
    words = Words.of(texts)
    data = words.data.tobytes().lower()
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    first_words = expand_ranges(words.bounds[:-1], n_shingles)
    starts = words.edges[first_words]
    ends = words.edges[
        first_words + np.repeat(np.minimum(n_words, shingle_words), n_shingles)
    ]

    offsets = lengths_to_offsets(n_shingles)
    bit_counts = np.zeros((len(texts), 64), np.int64)
    digest = xxhash.xxh64_intdigest
    for chunk_start, chunk_end in pairwise(
        [*range(0, len(starts), _BLOCK_SHINGLES), len(starts)]
    ):
        spans = zip(
            starts[chunk_start:chunk_end].tolist(),
            (ends[chunk_start:chunk_end] - 1).tolist(),
            strict=True,
        )
        hashes = np.array(
            [digest(data[start:end], _SEED) for start, end in spans], "<u8"
        )
        # Pack four 16-bit counters into each uint64, so one addition updates four bit counts.
        counters = (
            np.unpackbits(hashes.view(np.uint8))
            .astype(np.uint16)
            .view(np.uint64)
            .reshape(-1, 16)
        )
        local_offsets = np.clip(offsets, chunk_start, chunk_end) - chunk_start
        text_indices = np.flatnonzero(np.diff(local_offsets))
        bit_counts[text_indices] += np.add.reduceat(
            counters, local_offsets[text_indices]
        ).view(np.uint16)
    return np.packbits(2 * bit_counts > n_shingles[:, None]).view("<i8")


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Return edges (``a``, ``b``) that transitively connect distinct ``fingerprint`` values within ``max_distance``.

    Each bucket has at most ``max_bucket_rows`` members. Instead of all matching pairs, it emits one edge from each
    member to the first member of its connected component of verified matches.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("Fingerprints can be allowed to differ in 0 to 63 bits.")
    # A bucket with at most max_distance unmasked bits cannot be split, and can have up to 2**max_distance members.
    max_bucket_rows = min(max(max_bucket_rows, 2**max_distance), 2**62)
    free_bits_expr = "filter(transform(sequence(0, 63), place -> shiftleft(1L, place)), bit -> mask & bit = 0)"
    block_mask_expr = f"aggregate(filter({free_bits_expr}, (bit, i) -> i % {max_distance + 1} = block), mask, (bits, bit) -> bits | bit)"
    refined_masks_expr = f"explode(transform(sequence(0, {max_distance}), block -> {block_mask_expr})) AS mask"

    bucket_keys, bucketed_dfs = ["mask", "bits"], []
    oversized_df = fingerprints.selectExpr("fingerprint", "0L AS mask")
    n_oversized = 1
    while n_oversized:
        members = oversized_df.selectExpr("fingerprint", refined_masks_expr).selectExpr(
            "*", "fingerprint & mask AS bits"
        )
        members = materialize_with_count(members.distinct())
        oversized_buckets, n_oversized = materialize_with_count(
            members.rows.groupBy(*bucket_keys)
            .count()
            .filter(f"count > {max_bucket_rows}")
        )
        members = join_many_to_one(
            members, oversized_buckets, bucket_keys, "left", spread_by="fingerprint"
        )
        bucketed_dfs.append(members.filter("count IS NULL"))
        oversized_df = members.filter("count IS NOT NULL")

    buckets = (
        union_all(bucketed_dfs)
        .groupBy(*bucket_keys)
        .agg(*columns(members="collect_set(fingerprint)"))
    )
    candidate_buckets = buckets.filter("size(members) > 1").select("members")
    return candidate_buckets.mapInArrow(
        partial(_verify_candidate_pairs, max_distance=max_distance), "a long, b long"
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> MaterializedResult:
    """Materialize each row's ``doc_id``, document key and ``fingerprint``."""

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    compute_simhashes(texts[chunk], shingle_words)
                    for chunk in iter_chunk_slices(texts)
                ]
            )
        )

    keyed_df = with_document_key(repartition_small_input(docs.select("doc_id", "text")))
    return materialize_with_count(
        keyed_df.withColumn(
            "fingerprint", simhash_udf(col("text").cast("binary"))
        ).drop("text")
    )


def _groups(df: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its group's ``component_id`` and smallest document key (``first``).

    ``has_company`` is true if the group contains more than one row.
    """
    aggregations = columns(
        component_id="min(doc_id)",
        first="min(struct(_id, _variant))",
        has_company="count(*) > 1",
    )
    fingerprints = materialize(df.groupBy("fingerprint").agg(*aggregations))
    components = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance)
    ).toDF("fingerprint", "component")
    matched = materialize_with_count(fingerprints.join(components, "fingerprint"))
    canonical_keys = matched.rows.groupBy("component").agg(
        *columns(lowest_id="min(component_id)", lowest_key="min(first)")
    )
    labeled_df = join_many_to_one(
        matched, canonical_keys, ["component"], spread_by="fingerprint"
    )
    labeled_df = labeled_df.selectExpr(
        "fingerprint",
        "lowest_id AS component_id",
        "lowest_key AS first",
        "true AS has_company",
    )
    return fingerprints.join(matched.rows, "fingerprint", "left_anti").unionByName(
        labeled_df
    )


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Check the Hamming distance of all pairs in each bucket, and yield edges from members to their component roots.

    Members are compared at offsets 1, 2, ..., vectorized across all buckets in a batch.
    """
    for batch in batches:
        fingerprints = batch["members"].flatten().to_numpy()
        sizes = pc.list_value_length(batch["members"]).to_numpy()
        bucket_ends = np.repeat(np.cumsum(sizes), sizes)
        left_indices = np.arange(len(fingerprints))
        roots = np.arange(len(fingerprints))
        for offset in range(1, sizes.max(initial=0)):
            left_indices = left_indices[
                left_indices + offset < bucket_ends[left_indices]
            ]
            matches = left_indices[
                np.bitwise_count(
                    (
                        fingerprints[left_indices] ^ fingerprints[left_indices + offset]
                    ).view(np.uint64)
                )
                <= max_distance
            ]
            if (roots[matches] != roots[matches + offset]).any():
                roots = local_connected_components(
                    len(fingerprints), roots[matches], roots[matches + offset]
                )[roots]
        non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
        yield pa.record_batch(
            {"a": fingerprints[non_roots], "b": fingerprints[roots[non_roots]]}
        )
