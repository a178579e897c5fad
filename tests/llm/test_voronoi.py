"""Test top-k inner product search against brute-force scoring of all pairs."""

import numpy as np
import pytest

from cohortspark.llm.voronoi import (
    TilingConfig,
    plan_tiles,
    quantize,
    top_inner_products,
)
from cohortspark.session import create_small_dataframe
from tests.compare import collect_sorted_rows

MAX_LONG = 2**63 - 1


def vectors(spark, rows):
    df = create_small_dataframe(
        spark, rows, "vec_id long, vector array<long>"
    ).repartition(3)
    return df.selectExpr("*", "0 AS cell", "0 AS score", "0 AS VECTOR")


def brute_force_knn(queries, data, k):
    neighbours = []
    for query_id, query in queries:
        scores = (
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        )
        top_k = sorted(
            (-max(min(score, MAX_LONG), -MAX_LONG), vec_id) for score, vec_id in scores
        )[:k]
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, start=1)
        ]
    return sorted(neighbours)


def clustered(rng, n_rows):
    centres = rng.normal(size=(8, 6))
    centres *= 1000 / np.linalg.norm(centres, axis=1, keepdims=True)
    return (centres[rng.integers(0, 8, n_rows)] + rng.normal(0, 3, (n_rows, 6))).astype(
        int
    )


@pytest.mark.parametrize("shape", ["clustered", "tied", "unequal lengths"])
def test_search_matches_brute_force(spark, shape):
    rng = np.random.default_rng(0)
    points = {
        "clustered": clustered(rng, 900),
        "tied": np.vstack([rng.integers(-1, 2, (600, 3)), np.ones((300, 3), int)]),
        "unequal lengths": (
            rng.normal(size=(900, 2)) * rng.lognormal(4, 1, (900, 1))
        ).astype(int),
    }[shape]
    data = list(zip(rng.permutation(900).tolist(), points.tolist(), strict=True))
    result = top_inner_products(
        vectors(spark, data[::7]),
        vectors(spark, data),
        k=5,
        tiling=TilingConfig(8, 4, 8),
    )
    assert collect_sorted_rows(result) == brute_force_knn(data[::7], data, 5)


def test_prunes_distant_cells_and_splits_large_cells(spark):
    rng = np.random.default_rng(1)
    points = clustered(rng, 1500)
    data = list(
        enumerate(
            [*points.tolist(), *(points[0] + rng.integers(-2, 3, (500, 6))).tolist()]
        )
    )
    tiling = TilingConfig(block_rows=50, group_blocks=1, max_pivots=16)
    candidate_blocks = plan_tiles(
        vectors(spark, data[:1500:10]), vectors(spark, data), 5, tiling
    ).data
    block_stats = candidate_blocks.selectExpr(
        "count(DISTINCT group)", "sum(size(members))", "max(size(members))"
    )
    n_groups, n_replicas, max_block_size = block_stats.first()
    assert n_replicas < 0.3 * n_groups * 2000 and max_block_size < 100


def test_prunes_duplicate_vectors_that_cannot_rank_in_top_k(spark):
    data = [(vec_id, [3, 4]) for vec_id in range(500)]
    candidate_blocks = plan_tiles(
        vectors(spark, data[:1]), vectors(spark, data), 5, TilingConfig()
    ).data
    assert [
        member.vec_id
        for block in candidate_blocks.collect()
        for member in block.members
    ] == list(range(6))


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, [MAX_LONG, MAX_LONG]),
        (5, [2**30 + 1, -(2**30) - 7]),
    ]
    rows = [
        *valid_rows,
        (1, [1, 2]),
        (1, [9, 9]),
        (None, [5, 5]),
        (6, None),
        (7, [1, None]),
    ]
    result = top_inner_products(
        vectors(spark, [*rows, (8, [2**30 + 3, 1, 1])]), vectors(spark, rows)
    )
    assert collect_sorted_rows(result) == brute_force_knn(
        [*valid_rows, (8, [2**30 + 3, 1, 1])], valid_rows, 5
    )


@pytest.mark.parametrize(
    ("queries", "data"), [([], []), ([(1, [1])], []), ([(1, [1])], [(1, [1])])]
)
def test_returns_no_rows_without_candidates(spark, queries, data):
    assert (
        top_inner_products(vectors(spark, queries), vectors(spark, data)).collect()
        == []
    )


def test_quantize_rounds_down_and_drops_null_or_non_finite_vectors(spark):
    rows = [
        (1, [0.5, -0.001]),
        (2, None),
        (3, [None]),
        (4, [float("nan")]),
        (5, [float("-inf")]),
    ]
    assert collect_sorted_rows(
        quantize(
            create_small_dataframe(spark, rows, "vec_id long, embedding array<float>")
        )
    ) == [(1, [128, -1])]
