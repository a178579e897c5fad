"""Exact k-nearest-neighbour search for all points in a low-dimensional space.

The space is partitioned into regions with similar point counts, and points are shuffled by region. Each point
first searches its own region. This gives an upper bound on the distance to any closer neighbour, so only the
regions within that radius are searched next. Duplicate points are reduced to a few representatives beforehand,
so the search cost does not grow with the number of duplicates.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, pandas_udf

from cohortspark.functions.sql_text import columns
from cohortspark.operators.joins import join_many_to_one
from cohortspark.operators.partitions import spread
from cohortspark.scratch import materialize
from cohortspark.session import get_rows_per_task

PARTS_PER_SPLIT = 256
"""Maximum number of subregions per split. Subregions that are still too large are split again."""

_REGION_POINTS = 4096
_LEAF_POINTS = 96
_DRAWS_PER_REGION = 64
_QUERIES_AT_ONCE = 4096


class _KDTree:
    """A k-d tree of median splits. The root is node 1, and the children of node i are 2i and 2i + 1."""

    def __init__(self, points: np.ndarray, n_leaves: float):
        self.depth = math.ceil(math.log2(max(n_leaves, 1)))
        self.axes, self.offsets = np.zeros(2**self.depth, np.int32), np.zeros(
            2**self.depth
        )
        points_by_node = {1: points}
        for node in range(1, 2**self.depth):
            node_points = points_by_node.pop(node)
            if len(node_points):
                self.axes[node] = np.ptp(node_points, axis=0).argmax()
                self.offsets[node] = np.median(node_points[:, self.axes[node]])
            is_right = node_points[:, self.axes[node]] > self.offsets[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~is_right],
                node_points[is_right],
            )

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf that contains each point."""
        nodes = np.ones(len(points), dtype=np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + (
                points[np.arange(len(points)), self.axes[nodes]] > self.offsets[nodes]
            )
        return nodes

    def abroad(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point indices, leaves) for leaves that may be within each point's radius, excluding its own."""
        point_indices = np.arange(len(points))
        nodes = np.ones(len(points), dtype=np.int64)
        for _ in range(self.depth):
            signed_distance = (
                points[point_indices, self.axes[nodes]] - self.offsets[nodes]
            )
            go_left = signed_distance <= radii[point_indices]
            go_right = signed_distance > -radii[point_indices]
            point_indices = np.append(point_indices[go_left], point_indices[go_right])
            nodes = np.append(2 * nodes[go_left], 2 * nodes[go_right] + 1)
        is_other_leaf = nodes != self.home(points)[point_indices]
        return point_indices[is_other_leaf], nodes[is_other_leaf]


def nearest_neighbours(points: DataFrame, k: int) -> DataFrame:
    """Find each row's ``k`` nearest neighbours by Euclidean distance, excluding the row itself.

    ``points`` must have a unique ``id`` and a ``point`` array. Returns id, neighbour, distance and a 1-based
    ``rank``. Ties are broken arbitrarily.
    """
    points = materialize(points.select("id", "point"))
    # Spark applies this limit in each task before the shuffle, so large groups of duplicates are never shuffled.
    copy_no_expr = "row_number() OVER (PARTITION BY point ORDER BY id) AS copy_no"
    nearest = _top_k_per_point(
        points.selectExpr("*", copy_no_expr).where(f"copy_no <= {k + 1}"), k + 1
    )
    neighbours_expr = f"slice(filter(nearest, found -> found.neighbour != id), 1, {k})"
    return (
        join_many_to_one(points, nearest, ["point"], spread_by="id")
        .selectExpr("id", f"posexplode({neighbours_expr}) AS (place, found)")
        .selectExpr(
            "id", "found.neighbour", "found.distance", "bigint(place + 1) AS rank"
        )
    )


def partition_into_regions(
    points: DataFrame, region_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Assign each ``point`` to a ``region`` of at most ``2 * region_size`` points.

    Returns the assigned points and the k-d trees used at each level. Each iteration builds a tree from a sample of
    every oversized region. The trees split on rotated coordinates (``tilted``), so that distinct points do not tie
    on an axis. Only identical points cannot be separated.
    """
    rotated = pandas_udf(_apply_random_rotation, "array<double>")("point")
    points = materialize(points.withColumns({"tilted": rotated, "region": expr("1L")}))
    levels = []
    max_count = math.inf

    def build_tree(sample: pd.DataFrame) -> pd.DataFrame:
        tree = _KDTree(np.stack(sample.tilted), sample.n_parts.iloc[0])
        return pd.DataFrame(
            [(sample.region.iloc[0], tree.depth, tree.axes, tree.offsets)]
        )

    while True:
        oversized_regions = materialize(
            points.groupBy("region").count().where(f"count > {2 * region_size}")
        )
        previous_max_count = max_count
        max_count = oversized_regions.agg(F.max("count")).first()[0]
        if max_count in (None, previous_max_count):
            return points, levels
        sampled = (
            join_many_to_one(points, oversized_regions, ["region"], spread_by="tilted")
            .selectExpr(
                "*", f"least(count / {region_size}, {PARTS_PER_SPLIT}) AS n_parts"
            )
            .where(
                f"pmod(xxhash64(point, region), count) < {_DRAWS_PER_REGION} * n_parts"
            )
        )
        schema = "region long, depth int, axes array<int>, offsets array<double>"
        levels.append(
            materialize(sampled.groupBy("region").applyInPandas(build_tree, schema))
        )
        points = materialize(_route_to_subregions(points, levels[-1], radius="0D"))


def _apply_random_rotation(points: pd.Series) -> pd.Series:
    matrix = np.stack(points)
    return pd.Series(
        list(
            matrix
            @ np.linalg.qr(np.random.default_rng(0).normal(size=matrix.shape[1:] * 2)).Q
        )
    )


def _route_to_subregions(points: DataFrame, trees: DataFrame, radius: str) -> DataFrame:
    """Route each point whose region has a tree to every subregion within ``radius``.

    With a radius of 0, a point is routed only to the subregion that contains it.
    """
    signed_distance = "tilted[axes[node]] - offsets[node]"
    children = f"array(IF({signed_distance} <= {radius}, 2 * node, NULL), IF({signed_distance} > -{radius}, 2 * node + 1, NULL))"
    step = f"(nodes, level) -> flatten(transform(nodes, node -> array_compact({children})))"
    leaves = f"aggregate(sequence(1, depth), array(1), {step})"
    region = expr("coalesce(shiftleft(region - 1, depth) + leaf, region)")
    joined = join_many_to_one(points, trees, ["region"], "left", spread_by="tilted")
    exploded = joined.selectExpr("*", f"explode_outer({leaves}) AS leaf")
    return exploded.withColumn("region", region).select(points.columns)


def _top_k_per_point(candidates: DataFrame, k: int) -> DataFrame:
    """Return each distinct ``point`` with a sorted array ``nearest`` of its k nearest candidates, including itself."""
    region_size = max(
        min(_REGION_POINTS, get_rows_per_task(candidates.sparkSession)), 2 * k
    )
    partitioned, levels = partition_into_regions(candidates, region_size)

    def search_local_region(region_points: pd.DataFrame) -> pd.DataFrame:
        queries = region_points[region_points.copy_no == 1].reset_index()
        neighbours = _search_neighbours(queries.assign(radius=np.inf), region_points, k)
        radii = neighbours.distance.map(
            lambda distances: distances[-1] if len(distances) == k else np.inf
        )
        return neighbours.assign(
            radius=radii, tilted=queries.tilted, home=queries.region
        )

    def search_remote_region(
        queries: pd.DataFrame, region_points: pd.DataFrame
    ) -> pd.DataFrame:
        return (
            _search_neighbours(queries, region_points, k)
            if len(queries) and len(region_points)
            else pd.DataFrame()
        )

    def group_by_region(df: DataFrame) -> GroupedData:
        return spread(df, "region").groupBy("region")

    id_type = candidates.schema["id"].dataType.simpleString()
    result_schema = (
        f"point array<double>, distance array<double>, neighbour array<{id_type}>"
    )
    routing_schema = "radius double, tilted array<double>, home long"
    local_results = materialize(
        group_by_region(partitioned).applyInPandas(
            search_local_region, f"{result_schema}, {routing_schema}"
        )
    )
    remote_queries = local_results.selectExpr(
        "point", "radius", "tilted", "home", "1L AS region"
    )
    for trees in levels:
        remote_queries = _route_to_subregions(remote_queries, trees, "radius")
    remote_queries = remote_queries.where("region != home")
    remote_results = (
        group_by_region(remote_queries)
        .cogroup(group_by_region(partitioned))
        .applyInPandas(search_remote_region, result_schema)
    )
    top_k_expr = f"slice(sort_array(flatten(collect_list(arrays_zip(distance, neighbour)))), 1, {k})"
    return (
        local_results.select(remote_results.columns)
        .unionByName(remote_results)
        .groupBy("point")
        .agg(*columns(nearest=top_k_expr))
    )


def _search_neighbours(
    queries: pd.DataFrame, candidates: pd.DataFrame, k: int
) -> pd.DataFrame:
    """Find up to k nearest candidates within each query's radius, using a finer-grained k-d tree as the index."""
    candidates = candidates.sort_values("id")
    query_points = np.stack(queries.point)
    candidate_points = np.stack(candidates.point)
    radii = queries.radius.to_numpy()
    rotated_queries = np.stack(queries.tilted)
    rotated_candidates = np.stack(candidates.tilted)
    tree = _KDTree(rotated_candidates, len(candidate_points) / _LEAF_POINTS)
    members_by_leaf = _positions_by_value(tree.home(rotated_candidates))
    distances = np.full((len(query_points), k), np.inf)
    indices = np.zeros((len(query_points), k), dtype=np.int64)

    def search_leaves(query_indices: np.ndarray, leaves: np.ndarray) -> None:
        for leaf, positions in _positions_by_value(leaves).items():
            members = members_by_leaf.get(leaf, positions[:0])
            for batch in np.array_split(
                query_indices[positions], 1 + len(positions) // _QUERIES_AT_ONCE
            ):
                leaf_distances = np.sqrt(
                    np.square(
                        query_points[batch, None] - candidate_points[members]
                    ).sum(axis=2)
                )
                merged = np.hstack([distances[batch], leaf_distances]), np.hstack(
                    [indices[batch], np.tile(members, (len(batch), 1))]
                )
                top_k = merged[0].argsort(axis=1)[:, :k]
                distances[batch], indices[batch] = (
                    np.take_along_axis(matrix, top_k, axis=1) for matrix in merged
                )

    search_leaves(np.arange(len(query_points)), tree.home(rotated_queries))
    search_leaves(*tree.abroad(rotated_queries, np.minimum(radii, distances[:, -1])))

    ids = candidates.id.to_numpy()[indices]
    n_found = (distances < radii[:, None]).sum(axis=1)
    results = {
        "point": queries.point.to_numpy(),
        "distance": [row[:n] for row, n in zip(distances, n_found)],
        "neighbour": [row[:n] for row, n in zip(ids, n_found)],
    }
    return pd.DataFrame(results)[n_found > 0]


def _positions_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    order = values.argsort(kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return dict(zip(distinct, np.split(order, starts[1:])))
