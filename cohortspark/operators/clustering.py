"""Deterministic k-means whose result does not depend on partitioning.

MLlib's k-means uses a single, partition-dependent initialisation. This implementation cheaply tries many
initialisations on a small weighted sample selected by hash (a lightweight coreset: Bachem, Lucic and Krause,
2018), then refines the best one on the full dataset.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from cohortspark.functions.sql_text import (
    array,
    columns,
    double_array,
    identifier,
    quote_identifiers,
)
from cohortspark.scratch import materialize

_CORESET_SAMPLES = 4096
_DISTANCES_PER_CHUNK = 2**14
_CONVERGENCE_TOLERANCE = 0.002
# The last bits of a floating-point sum depend on summation order, so round the centres to keep them deterministic.
_CENTRE_DECIMALS = 10


@dataclass(frozen=True)
class Clusters:
    """k-means clusters, ordered by descending size.

    Each point is assigned to the nearest centre in ``seeds``; ``means`` holds the centroids of the assigned points.
    """

    features: Sequence[str]
    seeds: np.ndarray
    means: np.ndarray
    sizes: np.ndarray

    def membership(self) -> Column:
        """Return a column with each row's 0-based cluster index, computed from its features."""
        distances = array(
            squared_distance(self.features, double_array(centre))
            for centre in self.seeds
        )
        return expr(
            f"array_position({distances}, array_min({distances})) - 1"
            if len(self.seeds)
            else "bigint(NULL)"
        )


def squared_distance(features: Sequence[str], centre: str) -> str:
    """Build a SQL expression for the squared distance between a row's features and the SQL array ``centre``."""
    return " + ".join(
        f"pow({identifier(name)} - {centre}[{axis}], 2)"
        for axis, name in enumerate(features)
    )


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Compute the pairwise squared distances between points (rows) and centres (columns).

    Results are bit-identical to :func:`squared_distance`, so both resolve ties the same way.
    """
    return sum(
        np.square(x[:, None] - c)
        for x, c in zip(points.T, np.ascontiguousarray(centres.T))
    )


def chunk_points(points: np.ndarray, n_centres: int) -> list[np.ndarray]:
    """Split the points into chunks whose distance matrices fit in the CPU cache."""
    return np.array_split(points, 1 + len(points) * n_centres // _DISTANCES_PER_CHUNK)


def k_means(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    *,
    starts: int = 40,
    settled: float = _CONVERGENCE_TOLERANCE,
    seed: int = 0,
) -> Clusters:
    """Fit ``k`` clusters, or one per distinct point if there are fewer than ``k``.

    ``settled`` is the convergence tolerance: iteration stops once a pass reassigns at most that fraction of rows.
    """
    points = materialize(df.groupBy(*features).agg(*columns(weight="double(count(*))")))
    coreset, weights = _build_coreset(points, features, seed)
    if len(coreset) == 0:
        return Clusters(features, coreset, coreset, weights)
    rng = np.random.default_rng(seed)
    candidates = [
        _run_lloyd(
            coreset,
            weights,
            _sample_initial_centres(coreset, weights, k, rng, spread_out=run % 2 == 0),
        )
        for run in range(starts)
    ]
    seeds = min(
        candidates,
        key=lambda centres: weights @ squared_distances(coreset, centres).min(axis=1),
    )

    clusters, _ = _assign_clusters(points, features, seeds, seeds)
    while True:
        refined, n_reassigned = _assign_clusters(
            points, features, clusters.means, clusters.seeds
        )
        if n_reassigned <= settled * clusters.sizes.sum() or len(refined.sizes) < len(
            clusters.sizes
        ):
            break
        clusters = refined
    order = np.argsort(-clusters.sizes, kind="stable")
    return Clusters(
        features, clusters.seeds[order], clusters.means[order], clusters.sizes[order]
    )


def _build_coreset(
    points: DataFrame, features: Sequence[str], seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample up to about ``3 * _CORESET_SAMPLES`` weighted points, favouring frequent and outlying ones."""
    powers = [
        f"pow({identifier(name)}, {exponent})"
        for exponent in (1, 2)
        for name in features
    ]
    moments = [f"try_divide(sum(weight * {power}), sum(weight))" for power in powers]
    n_distinct, n_rows, *averages = points.selectExpr(
        "count(*)", "sum(weight)", *moments
    ).first()
    if not n_distinct:
        return np.zeros((0, len(features))), np.zeros(0)
    mean, mean_square = np.reshape(averages, (2, -1))
    variance = max(np.sum(mean_square - mean**2), 1e-12)
    importance = f"weight / {n_rows}D * (1 + ({squared_distance(features, double_array(mean))}) / {variance}D)"
    probability = f"least(1D, {_CORESET_SAMPLES} * ({importance} + 1 / {n_distinct}D))"
    uniform = f"(xxhash64({seed:d}, {quote_identifiers(features)}) / {2.0**64}D + 0.5)"
    sampled = points.where(f"{uniform} <= {probability}").selectExpr(
        *map(identifier, features), f"weight / {probability} AS w"
    )
    coreset = sampled.toArrow().to_pandas().sort_values(list(features)).to_numpy()
    return coreset[:, :-1], coreset[:, -1]


def _sample_initial_centres(
    points: np.ndarray,
    weights: np.ndarray,
    k: int,
    rng: np.random.Generator,
    spread_out: bool,
) -> np.ndarray:
    """Sample up to ``k`` distinct initial centres.

    ``spread_out`` enables k-means++, which finds small, distant clusters but is sensitive to outliers.
    """
    centres = []
    min_sq_distances = np.full(len(points), np.inf)
    while len(centres) < k and min_sq_distances.any():
        sampling_weights = weights * (
            min_sq_distances if centres and spread_out else min_sq_distances > 0
        )
        centres.append(
            points[rng.choice(len(points), p=sampling_weights / sampling_weights.sum())]
        )
        min_sq_distances = np.minimum(
            min_sq_distances, np.square(points - centres[-1]).sum(axis=1)
        )
    return np.array(centres)


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm on the coreset, stopping before any iteration that would leave a cluster empty."""
    labels, next_centres = None, centres
    for _ in range(100):
        previous_labels = labels
        labels = _find_nearest_centres(points, next_centres)
        sizes, sums = _sum_by_cluster(points, weights, labels, len(centres))
        if not sizes.all():
            break
        centres = next_centres
        next_centres = sums / sizes[:, None]
        if (
            np.average(labels != previous_labels, weights=weights)
            <= _CONVERGENCE_TOLERANCE
        ):
            break
    return centres


def _find_nearest_centres(points: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            squared_distances(chunk, seeds).argmin(axis=1)
            for chunk in chunk_points(points, len(seeds))
        ]
    )


def _sum_by_cluster(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    sums = [np.bincount(labels, weights * coords, k) for coords in points.T]
    return np.bincount(labels, weights, k), np.column_stack(sums)


def _assign_clusters(
    points: DataFrame,
    features: Sequence[str],
    seeds: np.ndarray,
    earlier_seeds: np.ndarray,
) -> tuple[Clusters, float]:
    """Assign each point to the nearest centre in ``seeds`` in a single pass.

    Returns the non-empty clusters and the number of rows reassigned relative to ``earlier_seeds``.
    """
    schema = ", ".join(
        [
            "cluster long, size double, moved double",
            *(f"sum_{i} double" for i in range(len(features))),
        ]
    )
    partial_totals = points.mapInPandas(
        partial(_assign_batches, seeds, earlier_seeds), schema
    )
    totals = partial_totals.groupBy("cluster").sum(*partial_totals.columns[1:])
    stats = np.array(sorted(row for row in totals.collect() if row[1] > 0))
    means = (stats[:, 3:] / stats[:, [1]]).round(_CENTRE_DECIMALS)
    return (
        Clusters(features, seeds[stats[:, 0].astype(int)], means, stats[:, 1]),
        stats[:, 2].sum(),
    )


def _assign_batches(
    seeds: np.ndarray, earlier_seeds: np.ndarray, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    totals = np.zeros((len(seeds), 2 + seeds.shape[1]))
    for batch in batches:
        weights = batch.pop("weight").to_numpy()
        points = batch.to_numpy()
        labels = _find_nearest_centres(points, seeds)
        previous_labels = _find_nearest_centres(points, earlier_seeds)
        sizes, sums = _sum_by_cluster(points, weights, labels, len(seeds))
        totals += np.column_stack(
            [
                sizes,
                np.bincount(labels, weights * (labels != previous_labels), len(seeds)),
                sums,
            ]
        )
    yield pd.DataFrame(totals).reset_index().set_axis(
        range(1 + totals.shape[1]), axis="columns"
    )
