"""Eigendecomposition of a scatter matrix using pivoted Cholesky and one-sided Jacobi.

The matrix is factored as L L'. Rotating pairs of L's columns preserves that product. Once all
columns are orthogonal, their squared norms are the eigenvalues and their directions the
eigenvectors (Veselić and Hari, "A Note on a One-Sided Jacobi Algorithm", 1989). Unlike standard
solvers, this computes even the smallest eigenvalues to full relative precision when dimensions
differ in scale.
"""

from collections.abc import Iterator

import numpy as np

_MAX_SWEEPS = 60


def compute_eigenpairs(
    scatter: np.ndarray, noise: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return eigenvalues above the `noise` floor, descending, and their unit eigenvectors as rows.

    Each vector's largest-magnitude entry is positive. Equal eigenvalues stay in pivot order.
    """
    rotated = orthogonalise_columns(pivoted_cholesky(scatter, noise))
    eigenvalues = (rotated**2).sum(axis=1)
    eigenvectors = rotated / np.sqrt(eigenvalues)[:, None]
    for vector in eigenvectors:
        vector *= np.sign(vector[np.abs(vector).argmax()])
    order = np.argsort(-eigenvalues, kind="stable")
    return eigenvalues[order], eigenvectors[order]


def pivoted_cholesky(scatter: np.ndarray, noise: np.ndarray) -> np.ndarray:
    """Return the columns of the Cholesky factor L as rows. L is triangular in pivot order.

    Each step pivots on the dimension with the largest residual variance. A dimension whose residual
    is at most its `noise` is never a pivot, so the column count equals the numerical rank.
    """
    columns = np.zeros_like(scatter)
    residual_variance = scatter.diagonal().copy()
    is_unpivoted = np.ones(len(scatter), bool)
    for rank in range(len(scatter)):
        eligible = np.flatnonzero(is_unpivoted & (residual_variance > noise))
        if not len(eligible):
            return columns[:rank]
        pivot = eligible[residual_variance[eligible].argmax()]
        residual_row = scatter[pivot] - columns[:rank, pivot] @ columns[:rank]
        columns[rank] = is_unpivoted * residual_row / np.sqrt(residual_variance[pivot])
        residual_variance -= columns[rank] ** 2
        is_unpivoted[pivot] = False
    return columns


def orthogonalise_columns(columns: np.ndarray) -> np.ndarray:
    """Apply Jacobi rotations to pairs of columns, given as rows, until all are orthogonal."""
    columns = columns.copy()
    tolerance = np.sqrt(columns.shape[1] + 4) * np.finfo(float).eps
    for _ in range(_MAX_SWEEPS):
        rotation_counts = (
            _rotate(columns, *pairs, tolerance)
            for pairs in _iter_disjoint_pairs(len(columns))
        )
        if not sum(rotation_counts):
            return columns
    raise ArithmeticError(f"the columns are not orthogonal after {_MAX_SWEEPS} sweeps")


def _iter_disjoint_pairs(n_columns: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each index pair once, in batches of disjoint pairs that can be rotated together."""
    left_idx = np.arange(n_columns)
    for index_sum in range(n_columns):
        right_idx = (index_sum - left_idx) % n_columns
        yield left_idx[left_idx < right_idx], right_idx[left_idx < right_idx]


def _rotate(
    columns: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray, tolerance: float
) -> int:
    """Orthogonalise each pair in place using the smaller angle. Return the number rotated."""
    left = columns[left_idx]
    right = columns[right_idx]
    dot_products = (left * right).sum(axis=1)
    left_norms = np.linalg.norm(left, axis=1)
    right_norms = np.linalg.norm(right, axis=1)
    needs_rotation = np.abs(dot_products) > tolerance * left_norms * right_norms
    cotangents = (right_norms**2 - left_norms**2)[needs_rotation] / (
        2 * dot_products[needs_rotation]
    )
    tangents = (
        1 / (cotangents + np.copysign(np.hypot(1, cotangents), cotangents))[:, None]
    )
    cosines = 1 / np.hypot(1, tangents)
    columns[left_idx[needs_rotation]] = cosines * (
        left[needs_rotation] - tangents * right[needs_rotation]
    )
    columns[right_idx[needs_rotation]] = cosines * (
        tangents * left[needs_rotation] + right[needs_rotation]
    )
    return np.count_nonzero(needs_rotation)
