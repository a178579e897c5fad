"""Connected components of an undirected graph."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortspark.functions.sql_text import columns
from cohortspark.operators.joins import join_many_to_one
from cohortspark.scratch import MaterializedResult, materialize_with_count
from cohortspark.session import get_rows_per_task


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` in a two-column edge list with the smallest node in its ``component``.

    The graph is contracted iteratively until no edges remain (Bögeholz, Brand and Todor, 2020). Each task finds the
    components of its own edges, then every node is merged into the lowest-hash node that any task connected it to.
    Rehashing in each iteration shrinks any graph, including long chains, by a constant factor, so the number of
    iterations is logarithmic.
    """
    remaining_edges = _deduplicate_edges(edges.toDF("a", "b"))
    mappings = []
    while remaining_edges.n_rows:
        node_to_leader, remaining_edges = _contract_graph(
            remaining_edges.rows, seed=len(mappings)
        )
        mappings.append(node_to_leader)

    labels, n_nodes = mappings.pop() if mappings else remaining_edges
    for node_to_leader in reversed(mappings):
        joined = join_many_to_one(
            node_to_leader,
            labels.toDF("leader", "label"),
            ["leader"],
            "left",
            spread_by="node",
        )
        labels, n_nodes = materialize_with_count(
            joined.selectExpr("node", "coalesce(label, leader) AS label")
        )
    labels = labels.toDF("node", "label")
    component_ids = labels.groupBy("label").agg(*columns(component="min(node)"))
    return join_many_to_one(
        MaterializedResult(labels, n_nodes), component_ids, ["label"], spread_by="node"
    ).select("node", "component")


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, for 0-based nodes and edges ``src[i]``-``dst[i]``.

    Runs union-find within a single task: attach each edge's higher root to its lower root and compress the paths,
    until both endpoints of every edge share a root.
    """
    root = np.arange(n_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _deduplicate_edges(edges: DataFrame) -> MaterializedResult:
    canonical_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize_with_count(canonical_edges.distinct())


def _contract_graph(
    edges: DataFrame, seed: int
) -> tuple[MaterializedResult, MaterializedResult]:
    """Contract the graph once, returning the ``node``-to-``leader`` mapping and the edges between leaders."""
    most_edges = get_rows_per_task(edges.sparkSession)
    node_type = edges.schema["a"].dataType.simpleString()
    hashed = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS hash_a", f"xxhash64({seed}, b) AS hash_b"
    )
    star_edges = hashed.mapInArrow(
        partial(_contract_partition, most_edges=most_edges),
        f"a {node_type}, b {node_type}",
    )
    star_edges, n_star_edges = materialize_with_count(star_edges)
    leader_expr = f"min_by(b, struct(xxhash64({seed}, b), b))"
    node_to_leader = materialize_with_count(
        star_edges.groupBy(*columns(node="a")).agg(*columns(leader=leader_expr))
    )
    for endpoint, other_endpoint in ("ba", "ab"):
        leaders = node_to_leader.rows.toDF(endpoint, "leader")
        joined = join_many_to_one(
            MaterializedResult(star_edges, n_star_edges),
            leaders,
            [endpoint],
            spread_by=other_endpoint,
        )
        star_edges = joined.selectExpr(f"leader AS {endpoint}", other_endpoint)
    return node_to_leader, _deduplicate_edges(star_edges)


def _contract_partition(
    batches: Iterator[pa.RecordBatch], most_edges: int
) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each node to its local component root, buffering about ``most_edges`` edges at a time."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= most_edges:
            yield _to_star_edges(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(pa.concat_batches(buffer))


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    hash_order = np.argsort(np.concatenate([edges["hash_a"], edges["hash_b"]]))
    encoded = (
        pa.concat_arrays([edges["a"], edges["b"]]).take(hash_order).dictionary_encode()
    )
    nodes = encoded.dictionary
    endpoints = np.empty(len(hash_order), np.int64)
    endpoints[hash_order] = encoded.indices
    return pa.record_batch(
        {
            "a": nodes,
            "b": nodes.take(
                local_connected_components(len(nodes), *endpoints.reshape(2, -1))
            ),
        }
    )
