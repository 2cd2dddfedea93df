"""Eigendecomposition of a scatter matrix using Jacobi rotations of its Cholesky factor.

Implements the method of Veselić and Hari (1989). The factor's condition number is the square root
of the matrix's, and small eigenvalues have about the same relative accuracy as large ones.
"""

from collections.abc import Iterator

import numpy as np

# A residual below this fraction of its original diagonal entry is treated as rounding noise.
_NOISE_TOLERANCE = 2.0**-36
_MAX_SWEEPS = 60


def compute_principal_axes(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues in descending order and their unit eigenvectors as columns.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    rotated = orthogonalize_columns(pivoted_cholesky(scatter))
    norms = np.linalg.norm(rotated, axis=0)
    order = np.argsort(-norms, kind="stable")
    axes = rotated[:, order] / norms[order]
    is_positive = axes.max(axis=0, initial=0) >= -axes.min(axis=0, initial=0)
    return norms[order] ** 2, np.where(is_positive, axes, -axes)


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """Return a factor ``L`` with ``rank(scatter)`` columns such that ``L @ L.T == scatter``.

    Each step pivots on the largest residual diagonal entry. ``L`` is lower triangular when its rows
    are permuted into pivot order.
    """
    size = len(scatter)
    factor = np.zeros((size, size))
    residual = scatter.diagonal().copy()
    is_pivot = np.zeros(size, bool)
    for rank in range(size):
        residual[is_pivot | (residual <= _NOISE_TOLERANCE * scatter.diagonal())] = 0
        pivot = residual.argmax()
        if residual[pivot] == 0:
            return factor[:, :rank]
        column = scatter[pivot] - factor[:, :rank] @ factor[pivot, :rank]
        factor[:, rank] = np.where(is_pivot, 0, column / np.sqrt(residual[pivot]))
        residual -= factor[:, rank] ** 2
        is_pivot[pivot] = True
    return factor


def orthogonalize_columns(factor: np.ndarray) -> np.ndarray:
    """Orthogonalize the factor's columns using pairwise Jacobi rotations.

    Rotations preserve ``factor @ factor.T``, so the resulting columns align with its eigenvectors.
    """
    columns = factor.T.copy()
    tolerance = 4 * np.finfo(float).eps * np.sqrt(len(factor))
    for _ in range(_MAX_SWEEPS):
        if not sum(
            _apply_jacobi_rotations(columns, *pairs, tolerance)
            for pairs in _iter_disjoint_pairs(len(columns))
        ):
            return columns.T
    raise ArithmeticError(f"the rotations did not settle in {_MAX_SWEEPS} sweeps")


def _iter_disjoint_pairs(count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all index pairs below ``count``, in batches of disjoint pairs for parallel rotation."""
    indices = np.arange(count)
    for index_sum in range(count):
        partners = (index_sum - indices) % count
        yield indices[indices < partners], partners[indices < partners]


def _apply_jacobi_rotations(
    columns: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray, tolerance: float
) -> int:
    """Orthogonalize column pairs in place using the smaller angle and return the number rotated."""
    left = columns[left_idx]
    right = columns[right_idx]
    dot_product = np.vecdot(left, right)
    sq_norms = (np.vecdot(left, left), np.vecdot(right, right))
    needs_rotation = np.abs(dot_product) > tolerance * np.sqrt(sq_norms[0]) * np.sqrt(
        sq_norms[1]
    )
    sq_norm_diff = sq_norms[0] - sq_norms[1]
    angle = (
        needs_rotation
        * np.arctan2(
            2 * dot_product * np.copysign(1, sq_norm_diff), np.abs(sq_norm_diff)
        )
        / 2
    )
    cosine = np.cos(angle)[:, None]
    sine = np.sin(angle)[:, None]
    columns[left_idx], columns[right_idx] = (
        cosine * left + sine * right,
        cosine * right - sine * left,
    )
    return int(needs_rotation.sum())
