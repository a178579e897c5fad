"""A scalable two-dimensional embedding that preserves local neighbourhoods.

t-SNE (van der Maaten and Hinton, 2008) compares all pairs, so it is run on a fixed number of landmarks: the
converged k-means centroids of all points. Each point's coordinates are then interpolated from its nearest
landmarks, without a shuffle.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf, struct

from cohortspark.operators.clustering import chunk_points, k_means, squared_distances

DEFAULT_LANDMARKS = 400

_LANDMARK_TOLERANCE = 0.03
_PERPLEXITY = 15
_TSNE_ITERATIONS = 400
_N_NEAREST_LANDMARKS = 5


def embed(
    df: DataFrame, feature_cols: Sequence[str], n_landmarks: int = DEFAULT_LANDMARKS
) -> DataFrame:
    """Add the embedding coordinates ``x`` and ``y``. Identical points get the same coordinates. ``df`` is read twice."""
    landmarks = k_means(
        df, feature_cols, n_landmarks, starts=1, settled=_LANDMARK_TOLERANCE
    ).means
    if len(landmarks) < 2:
        return df.selectExpr("*", "0D AS x", "0D AS y")
    landmark_coords = _run_tsne(landmarks)
    sq_radius = (
        4
        * np.median(
            np.sort(squared_distances(landmark_coords, landmark_coords), axis=1)[
                :, : _N_NEAREST_LANDMARKS + 1
            ].max(axis=1)
        )
        or 1
    )

    @pandas_udf("x double, y double")
    def interpolate_coords(points: pd.DataFrame) -> pd.DataFrame:
        coords = [
            _place(chunk, landmarks, landmark_coords, sq_radius)
            for chunk in chunk_points(points.to_numpy(), len(landmarks))
        ]
        return pd.DataFrame(np.vstack(coords), columns=["x", "y"])

    return df.withColumn("_place", interpolate_coords(struct(*feature_cols))).select(
        *df.columns, "_place.*"
    )


def _compute_affinities(points: np.ndarray) -> np.ndarray:
    """Compute Gaussian neighbour probabilities, tuning each point's bandwidth to the target perplexity by bisection.

    Probabilities are symmetrised by their geometric mean, so only mutual neighbours attract. A small outlying batch
    has a single landmark, and would otherwise be pulled to the edge of the nearest cluster.
    """
    sq_distances = squared_distances(points, points)
    np.fill_diagonal(sq_distances, np.inf)
    sq_distances -= sq_distances.min(axis=1, keepdims=True)
    target_entropy = np.log(min(_PERPLEXITY, len(points) / 2))
    log_precision = np.zeros((len(points), 1))
    step_size = 16.0
    for _ in range(20):
        probs = np.exp(-sq_distances * np.exp(log_precision))
        probs /= probs.sum(axis=1, keepdims=True)
        entropy = -(probs * np.log(probs + 1e-300)).sum(axis=1, keepdims=True)
        log_precision = log_precision + np.sign(entropy - target_entropy) * step_size
        step_size = step_size / 2
    affinities = np.sqrt(probs * probs.T)
    return affinities / affinities.sum()


def _run_tsne(points: np.ndarray) -> np.ndarray:
    """Run t-SNE by gradient descent with momentum. PCA initialisation preserves the global structure."""
    centred = points - points.mean(axis=0)
    coords = centred @ np.linalg.svd(centred, full_matrices=False).Vh[:2].T
    coords = 0.01 * coords / (coords.std() or 1)
    velocity = 0
    affinities = _compute_affinities(points)
    for iteration in range(_TSNE_ITERATIONS):
        kernel = 1 / (1 + squared_distances(coords, coords))
        np.fill_diagonal(kernel, 0)
        exaggeration = 4 if iteration < _TSNE_ITERATIONS // 4 else 1
        forces = (exaggeration * affinities - kernel / kernel.sum()) * kernel
        velocity = 0.8 * velocity + len(points) / exaggeration * (
            forces @ coords - forces.sum(axis=1)[:, None] * coords
        )
        coords = coords + velocity
    return coords


def _place(
    points: np.ndarray,
    landmarks: np.ndarray,
    landmark_coords: np.ndarray,
    sq_radius: float,
) -> np.ndarray:
    """Average the coordinates of each point's nearest landmarks, weighted by inverse squared distance.

    Landmarks whose squared distance from the nearest one exceeds ``sq_radius`` in the embedding are down-weighted,
    so that points do not land in the gaps between clusters.
    """
    sq_distances = squared_distances(points, landmarks)
    neighbours = sq_distances.argpartition(
        min(_N_NEAREST_LANDMARKS, len(landmarks)) - 1, axis=1
    )[:, :_N_NEAREST_LANDMARKS]
    embedded_sq_distances = np.square(
        landmark_coords[neighbours] - landmark_coords[sq_distances.argmin(axis=1), None]
    ).sum(axis=2)
    weights = (
        1
        / (np.take_along_axis(sq_distances, neighbours, axis=1) + 1e-12)
        / (1 + np.square(embedded_sq_distances / sq_radius))
    )
    return np.einsum(
        "pa,pax->px",
        weights / weights.sum(axis=1, keepdims=True),
        landmark_coords[neighbours],
    )
