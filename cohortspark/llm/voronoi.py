"""Exact top-k search by inner product, as a Voronoi k-nearest-neighbour join (Lu, Shen, Chen and Ooi, 2012).

1. Partition queries and data into cells by nearest pivot, and split each cell into *blocks* of bounded size.
2. Use per-cell statistics to bound each query block's search to *rings*: ranges of distance from a cell's pivot.
3. Combine adjacent query blocks into a *group*, and replicate only the data in its rings to that group.
4. Compute exact scores for each *tile* (one group and one *slice* of its data), then merge the per-tile top-k results.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit

from cohortspark.functions.sql_text import array, columns
from cohortspark.llm.corpus import PassthroughColumns, broadcast_fields
from cohortspark.llm.texts import Texts, lengths_to_offsets
from cohortspark.llm.voronoi_cells import Diagram, Summaries
from cohortspark.scratch import materialize

_NO_SCORE = np.iinfo(np.int64).min
_BLOCKS_PER_CELL = 4
_ASSIGNMENT_BATCH_SIZE = 1024
_RING_TYPE = pa.struct(
    {
        "first_block": pa.int64(),
        "last_block": pa.int64(),
        "least": pa.float64(),
        "most": pa.float64(),
    }
)


@dataclass(frozen=True)
class TilingConfig:
    """Partitioning settings that bound task memory and broadcast size. They do not affect the result."""

    block_rows: int = 1024
    group_blocks: int = 16
    slice_blocks: int = 64
    max_pivots: int = 1024


class Tiles(NamedTuple):
    """Query and data blocks, replicated to every (``group``, ``slice``) tile that needs them."""

    queries: DataFrame
    data: DataFrame


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` with ``floor(scale * x)`` for each component of ``embedding``.

    Embeddings that are null or contain a null or non-finite value are dropped.
    """
    is_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    valid_df = PassthroughColumns(embeddings, "vec_id", "embedding").rows.filter(
        is_finite
    )
    return valid_df.selectExpr(
        "vec_id", f"transform(embedding, x -> floor({scale:d} * double(x))) AS vector"
    )


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int = 5,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return the ``k`` rows of ``data`` with the highest inner product for each query, excluding the query's own id.

    Both inputs have ``vec_id`` and an integer ``vector``. Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and
    ``score``; ties go to the smaller id. Only the first ``k + 1`` copies of a duplicate vector can reach the top k,
    so the rest are not searched.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the smallest vector.
    Short vectors are zero-padded, and scores are clamped to the 64-bit range. A query with fewer than ``k``
    candidates returns them all, and an empty input produces no rows. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("At least one match must be wanted.")

    def search_tile(tile_queries: pa.Table, tile_data: pa.Table) -> pa.Table:
        return _search_tile(tile_queries, tile_data, k)

    grouped_queries, grouped_data = (
        blocks.groupBy("group", "slice")
        for blocks in plan_tiles(queries, data, k, tiling)
    )
    matches = grouped_queries.cogroup(grouped_data).applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return matches.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        f"rank <= {k:d}"
    )


def plan_tiles(
    queries: DataFrame, data: DataFrame, k: int, tiling: TilingConfig
) -> Tiles:
    """Partition queries and data into blocks and assign the blocks to tiles (steps 1 to 3)."""
    spark = data.sparkSession
    copy_no_expr = "row_number() OVER (PARTITION BY vector ORDER BY vec_id) AS copy_no"
    data = materialize(
        _clean_vectors(data).selectExpr("*", copy_no_expr).filter(f"copy_no <= {k + 1}")
    )
    diagram = broadcast_fields(
        spark,
        Diagram.fit(data, _BLOCKS_PER_CELL * tiling.block_rows, tiling.max_pivots),
    )
    n_cells = len(diagram().pivots)
    assigned_df = materialize(_place(data, diagram, is_query=False))
    summaries = broadcast_fields(spark, Summaries.of(assigned_df, n_cells, k + 1))
    data_blocks, block_offsets = _salt_into_blocks(
        assigned_df, n_cells, tiling.block_rows
    )

    @arrow_udf(
        "array<struct<first_block: long, last_block: long, least: double, most: double>>"
    )
    def compute_rings(blocks: pa.Array) -> pa.Array:
        rings_per_block = (
            summaries().needed_rings(diagram(), _Block.of(block.values).vectors)
            for block in blocks
        )
        ring_structs = [
            [
                (block_offsets[cell], block_offsets[cell + 1] - 1, lo, hi)
                for cell, lo, hi in rings
            ]
            for rings in rings_per_block
        ]
        return pa.array(ring_structs, pa.list_(_RING_TYPE))

    query_blocks, _ = _salt_into_blocks(
        materialize(_place(_clean_vectors(queries), diagram, is_query=True)),
        n_cells,
        tiling.block_rows,
    )
    query_groups = query_blocks.selectExpr(
        f"block div {tiling.group_blocks:d} AS group", "members"
    )
    query_groups = materialize(
        query_groups.withColumn("rings", compute_rings("members"))
    )
    slice_blocks = min(
        tiling.slice_blocks,
        math.ceil(block_offsets[-1] / spark.sparkContext.defaultParallelism) or 1,
    )
    return _replicate_to_tiles(query_groups, data_blocks, slice_blocks)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    df = PassthroughColumns(vectors, "vec_id", "vector").rows
    df = df.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return df.groupBy(*columns(vec_id="bigint(vec_id)")).agg(
        *columns(vector="min(vector)")
    )


def _place(
    vectors: DataFrame, diagram: Callable[[], Diagram], is_query: bool
) -> DataFrame:
    """Return each vector's ``cell``, ``distance`` to the pivot and ``packed`` components (``size`` bytes each)."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch.slice(offset, _ASSIGNMENT_BATCH_SIZE)
                for offset in range(0, len(batch), _ASSIGNMENT_BATCH_SIZE)
            ):
                matrix = diagram().dense(chunk["vector"])
                pivot_distances = diagram().to_pivots(matrix, is_query)
                downcast = matrix.astype(dtype)
                packed = Texts(
                    downcast.view(np.uint8).ravel(),
                    np.arange(len(chunk) + 1) * downcast[0].nbytes,
                ).to_arrow()
                arrays = [
                    chunk["vec_id"],
                    pivot_distances.argmin(axis=1).astype(np.int32),
                    pivot_distances.min(axis=1),
                    packed,
                ]
                yield pa.record_batch(arrays, ["vec_id", "cell", "distance", "packed"])

    dtype = np.dtype(np.int64) if is_query else diagram().data_type
    assigned_df = vectors.mapInArrow(
        assign_cells, "vec_id long, cell int, distance double, packed binary"
    )
    return assigned_df.withColumn("size", lit(dtype.itemsize))


def _salt_into_blocks(
    assigned_df: DataFrame, n_cells: int, block_rows: int
) -> tuple[DataFrame, np.ndarray]:
    """Salt cells by id into blocks of about ``block_rows`` id-sorted ``members``. Also return per-cell block offsets."""
    cell_counts = dict(assigned_df.groupBy("cell").count().collect())
    block_offsets = lengths_to_offsets(
        [math.ceil(cell_counts.get(cell, 0) / block_rows) for cell in range(n_cells)]
    )
    offsets_expr = array(f"{offset}L" for offset in block_offsets)
    block_expr = f"{offsets_expr}[cell] + pmod(xxhash64(vec_id), {offsets_expr}[cell + 1] - {offsets_expr}[cell])"
    members_expr = "sort_array(collect_list(struct(vec_id, distance, size, packed)))"
    return (
        assigned_df.groupBy(*columns(block=block_expr)).agg(
            *columns(members=members_expr)
        ),
        block_offsets,
    )


def _replicate_to_tiles(
    query_groups: DataFrame, data_blocks: DataFrame, slice_blocks: int
) -> Tiles:
    """Replicate data to the groups whose rings contain it, and each query block to the slices its rings overlap."""
    # The alias avoids an ambiguous column reference when this side is cogrouped with the queries.
    required_blocks = (
        query_groups.selectExpr("group AS group", "inline(rings)")
        .groupBy("group", "first_block", "last_block")
        .agg(*columns(least="min(least)", most="max(most)"))
        .selectExpr("*", "explode(sequence(first_block, last_block)) AS block")
    )
    ring_filter_expr = (
        "filter(members, member -> member.distance BETWEEN least AND most) AS members"
    )
    data_tiles = required_blocks.join(data_blocks.hint("merge"), "block")
    data_tiles = data_tiles.selectExpr(
        "group", f"block div {slice_blocks} AS slice", "block", ring_filter_expr
    )
    ring_to_slices = f"ring -> sequence(ring.first_block div {slice_blocks}, ring.last_block div {slice_blocks})"
    query_tiles = query_groups.selectExpr(
        "*",
        f"explode(array_distinct(flatten(transform(rings, {ring_to_slices})))) AS slice",
    )
    return Tiles(query_tiles, data_tiles)


class _Block(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray
    longest: float

    @classmethod
    def of(cls, members: pa.StructArray) -> "_Block":
        packed = Texts.of(members.field("packed")).data
        vectors = packed.view(f"<i{members.field('size')[0]}").reshape(len(members), -1)
        return cls(
            members.field("vec_id").to_numpy(),
            vectors,
            np.linalg.norm(vectors.astype(float), axis=1).max(),
        )

    def inner_products(self, other: "_Block") -> np.ndarray:
        """Compute inner products in the fastest float type that keeps every partial sum exact, or else in integers."""
        for dtype in np.float32, np.float64:
            if self.longest * other.longest < 2 ** np.finfo(dtype).nmant:
                return self.vectors.astype(dtype) @ other.vectors.astype(dtype).T
        products = self.vectors.astype(object) @ other.vectors.astype(object).T
        return products.clip(_NO_SCORE + 1, -(_NO_SCORE + 1)).astype(np.int64)


class _TopKMatches:
    """Running top-k matches for a query block, in rank order."""

    def __init__(self, queries: _Block, k: int):
        self._queries, self._k = queries, k
        self._ids = np.zeros((len(queries.ids), k), np.int64)
        self._scores = np.full((len(queries.ids), k), _NO_SCORE)

    def offer(self, candidates: _Block) -> None:
        """Merge candidates into the top k. They must be sorted by id so that ties go to the smallest id."""
        products = self._queries.inner_products(candidates)
        to_update = np.flatnonzero(
            products.max(axis=1).astype(np.int64) >= self._scores[:, -1]
        )
        products = products[to_update].astype(np.int64)
        rows = np.arange(len(to_update))
        products[self._queries.ids[to_update, None] == candidates.ids] = _NO_SCORE
        ids = [self._ids[to_update]]
        scores = [self._scores[to_update]]
        for _ in range(self._k):
            best_idx = products.argmax(axis=1)
            ids.append(candidates.ids[best_idx])
            scores.append(products[rows, best_idx])
            products[rows, best_idx] = _NO_SCORE
        ids = np.column_stack(ids)
        scores = np.column_stack(scores)
        top_k_idx = rows[:, None], np.lexsort((ids, ~scores))[:, : self._k]
        self._ids[to_update], self._scores[to_update] = (
            ids[top_k_idx],
            scores[top_k_idx],
        )

    def table(self) -> pa.Table:
        rows, ranks = np.nonzero(self._scores != _NO_SCORE)
        arrays = (
            self._queries.ids[rows],
            self._ids[rows, ranks],
            self._scores[rows, ranks],
        )
        return pa.table(list(arrays), ["query_id", "vec_id", "score"])


def _search_tile(queries: pa.Table, data: pa.Table, k: int) -> pa.Table:
    """Find the top-k matches in one tile (step 4), scoring each query block only against its own candidate cells."""
    data_rows = zip(data["block"].to_pylist(), data["members"], strict=True)
    data_blocks = {
        block_id: _Block.of(members.values)
        for block_id, members in data_rows
        if len(members)
    }
    results = []
    for members, rings in zip(queries["members"], queries["rings"], strict=True):
        top_k = _TopKMatches(_Block.of(members.values), k)
        first_blocks, last_blocks = (
            rings.values.field(name).to_numpy()
            for name in ("first_block", "last_block")
        )
        for block_id, candidates in data_blocks.items():
            if ((first_blocks <= block_id) & (block_id <= last_blocks)).any():
                top_k.offer(candidates)
        results.append(top_k.table())
    return pa.concat_tables(results)
