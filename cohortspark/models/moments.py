"""Helpers for computing symmetric matrices as Spark aggregates and checking them for singularity."""

from collections.abc import Sequence

import numpy as np

from cohortspark.functions.sql_text import array

_SINGULARITY_TOLERANCE = 1e-12


def symmetric_matrix(template: str, terms: Sequence[str]) -> str:
    """Build a SQL array of the upper triangle by applying ``template``, e.g. "sum({} * {})", to each pair of terms."""
    entries = (
        template.format(a, b) for row, a in enumerate(terms) for b in terms[row:]
    )
    return array(entries)


def unpack(triangle: Sequence[float]) -> np.ndarray:
    """Rebuild the full matrix from the packed upper triangle produced by :func:`symmetric_matrix`."""
    size = int((2 * len(triangle)) ** 0.5)
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = triangle
    return matrix + np.triu(matrix, 1).T


def is_singular(matrix: np.ndarray, scale: float) -> bool:
    """Return whether a positive semi-definite matrix has an eigenvalue that is numerically zero relative to ``scale``."""
    return not np.linalg.eigvalsh(matrix)[0] > _SINGULARITY_TOLERANCE * scale
