"""Test key prefiltering and row bundling, which reduce the number of shuffled rows."""

import pytest

from cohortspark.operators import sieve as sieving
from cohortspark.operators.bundles import bundle, join_bundled
from cohortspark.operators.sieve import split_by_candidate_keys, prefiltered_anti_join
from tests.compare import collect_sorted_rows


@pytest.mark.parametrize("key", ["(id - 500) * 4096", "concat('s', id)"])
def test_only_rows_with_matching_keys_are_candidates(crowded, key):
    df = crowded.range(1000).selectExpr("id", f"{key} AS key")
    lookup_df = df.filter("id % 50 = 0")
    candidates_df, unmatched_df = split_by_candidate_keys(df, lookup_df, "key")
    assert (
        collect_sorted_rows(candidates_df) == collect_sorted_rows(lookup_df)
        and unmatched_df.count() == 980
    )


def test_prefiltered_anti_join_handles_nulls_duplicates_and_hash_collisions(
    crowded, monkeypatch
):
    monkeypatch.setattr(sieving, "SIEVE_BITS", 31)
    df = crowded.range(300).selectExpr("nullif(id div 2, 0) AS key", "id")
    excluded_df = df.filter("id % 40 = 0")
    assert collect_sorted_rows(
        prefiltered_anti_join(df, excluded_df, ["key"])
    ) == collect_sorted_rows(df.join(excluded_df, "key", "left_anti"))


def test_bundled_join_shuffles_one_row_per_key_per_batch_and_matches_inner_join(
    crowded,
):
    crowded.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "25")
    df = crowded.range(0, 100, 1, 1).selectExpr(
        "nullif(id div 10, 3) AS key", "id", "nullif(id % 7, 0) AS value"
    )
    names_df = crowded.range(9).selectExpr("id AS key", "string(id) AS name")
    joined_df = join_bundled(df, names_df, "key", ["id", "value"]).select(
        "key", "id", "value", "name"
    )
    assert bundle(df, ["key"]).count() == 12
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(names_df, "key")
    )
