"""Pivot selection and per-cell statistics that provide the distance bounds for the top-k search.

Adding one coordinate maps all vectors onto the unit sphere, which reduces maximum inner product search to
nearest-neighbour search (Neyshabur and Srebro, 2015). The size of both classes is set by the number of pivots.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from cohortspark.llm.texts import expand_ranges

_TOLERANCE = 1e-6
"""Slack added to every bound. Distances are at most 2 and have rounding errors near 1e-8."""

_MIN_PIVOTS = 8
_SAMPLES_PER_PIVOT = 8


@dataclass(frozen=True)
class Diagram:
    """Voronoi pivots on the unit sphere, and the maximum data vector norm, which is used to scale the data."""

    pivots: np.ndarray
    longest: float

    @classmethod
    def fit(cls, data: DataFrame, rows_per_cell: int, max_pivots: int) -> "Diagram":
        """Select pivots by farthest-first traversal of a small sample. The choice affects performance, not results.

        Pivots are ordered along a greedy nearest-neighbour path, so that cells with nearby ids need mostly the same data.
        """
        norm_expr = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"
        n_rows, n_dims, max_norm = data.selectExpr(
            "count(*)", "max(size(vector))", f"max({norm_expr})"
        ).first()
        placeholder = cls(np.zeros((1, (n_dims or 1) + 1)), max_norm or 1.0)
        if not n_rows:
            return placeholder
        n_pivots = min(max_pivots, max(_MIN_PIVOTS, math.ceil(n_rows / rows_per_cell)))
        sample = (
            data.orderBy(xxhash64("vec_id"))
            .limit(_SAMPLES_PER_PIVOT * n_pivots)
            .toArrow()
        )
        points = placeholder.lift(
            placeholder.dense(sample["vector"].combine_chunks()), is_query=False
        )

        selected = []
        min_distances = np.full(len(points), np.inf)
        while len(selected) < n_pivots and min_distances.max() > _TOLERANCE:
            selected.append(min_distances.argmax())
            min_distances = np.minimum(
                min_distances, _pairwise_distances(points, points[selected[-1:]])[:, 0]
            )
        ordered = [selected.pop()]
        while selected:
            ordered.append(
                selected.pop(
                    _pairwise_distances(points[selected], points[ordered[-1:]]).argmin()
                )
            )
        return cls(points[ordered], placeholder.longest)

    @property
    def width(self) -> int:
        """The maximum number of dimensions of any data vector."""
        return self.pivots.shape[1] - 1

    @property
    def data_type(self) -> np.dtype:
        """The smallest integer dtype that can hold every component of the data."""
        return np.min_scalar_type(max(-math.ceil(self.longest) - 1, -(2**63)))

    def dense(self, vectors: pa.Array) -> np.ndarray:
        """Pad or truncate vectors into a matrix of the data's width. Extra query components would only multiply zeros."""
        lengths = pc.list_value_length(vectors).to_numpy()
        matrix = np.zeros(
            (len(vectors), max(self.width, lengths.max(initial=0))), np.int64
        )
        matrix[
            np.repeat(np.arange(len(vectors)), lengths), expand_ranges(0, lengths)
        ] = vectors.flatten().to_numpy()
        return np.ascontiguousarray(matrix[:, : self.width])

    def lift(self, vectors: np.ndarray, is_query: bool) -> np.ndarray:
        """Map vectors onto the unit sphere, where a higher query-data inner product means a smaller distance."""
        norms = np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
        if is_query:
            return np.hstack([vectors / np.maximum(norms, 1), np.zeros_like(norms)])
        return np.hstack(
            [
                vectors / self.longest,
                np.sqrt(np.maximum(1 - (norms / self.longest) ** 2, 0)),
            ]
        )

    def to_pivots(self, vectors: np.ndarray, is_query: bool) -> np.ndarray:
        """Return the distance from each vector (rows) to each pivot (columns)."""
        return _pairwise_distances(self.lift(vectors, is_query), self.pivots)


@dataclass(frozen=True)
class Summaries:
    """Per-cell statistics: the radius (negative infinity for an empty cell) and the smallest distances to the pivot."""

    radius: np.ndarray
    closest: np.ndarray

    @classmethod
    def of(cls, assigned_df: DataFrame, n_cells: int, n_closest: int) -> "Summaries":
        """Compute the statistics from each vector's ``cell`` and ``distance`` to its pivot."""
        summaries = cls(
            np.full(n_cells, -np.inf), np.full((n_cells, n_closest), np.inf)
        )
        for cell, radius in assigned_df.groupBy("cell").max("distance").collect():
            summaries.radius[cell] = radius
        ranked_df = assigned_df.selectExpr(
            "cell",
            "distance",
            "row_number() OVER (PARTITION BY cell ORDER BY distance) AS n",
        )
        for cell, distance, rank in ranked_df.filter(f"n <= {n_closest}").collect():
            summaries.closest[cell, rank - 1] = distance
        return summaries

    def needed_rings(
        self, diagram: Diagram, queries: np.ndarray
    ) -> list[tuple[int, float, float]]:
        """Return each cell that may contain a neighbour of any query, with the min and max pivot distance to search."""
        pivot_distances = diagram.to_pivots(queries, is_query=True)
        n_closest = self.closest.shape[1]
        nearest_cells = np.argsort(pivot_distances, axis=1)[:, :n_closest]
        upper_bounds = (
            np.take_along_axis(pivot_distances, nearest_cells, axis=1)[:, :, None]
            + self.closest[nearest_cells]
        )
        # The search radius covers enough points to leave k after excluding the query's own row.
        search_radius = (
            np.sort(upper_bounds.reshape(len(queries), -1), axis=1)[
                :, n_closest - 1, None
            ]
            + _TOLERANCE
        )

        separation = (
            _pairwise_distances(diagram.pivots[nearest_cells[:, 0]], diagram.pivots)
            + _TOLERANCE
        )
        crosses_boundary = (
            pivot_distances**2 - pivot_distances.min(axis=1, keepdims=True) ** 2
            <= 2 * search_radius * separation + _TOLERANCE
        )
        is_candidate = crosses_boundary & (
            pivot_distances - search_radius < self.radius
        )
        inner_radii = np.where(
            is_candidate, pivot_distances - search_radius, np.inf
        ).min(axis=0)
        outer_radii = np.where(is_candidate, pivot_distances + search_radius, 0).max(
            axis=0
        )
        return [
            (cell, inner_radii[cell], outer_radii[cell])
            for cell in np.flatnonzero(is_candidate.any(axis=0))
        ]


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    sq_distances = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(sq_distances, 0))
