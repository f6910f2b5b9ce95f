"""Eigenvectors of a symmetric matrix by spectral divide and conquer."""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a square matrix by the QR-based dynamically weighted Halley iteration.

    Every step maps all singular values closer to 1, with weights that follow
    the smallest one; about six steps suffice for any condition number.
    Directions with a singular value of zero keep it.
    """
    size = len(matrix)
    scale = np.linalg.norm(matrix)
    if scale == 0:
        return np.zeros_like(matrix)
    found, least = matrix / scale, _EPS
    for _ in range(40):
        square = least * least
        d = np.cbrt(4 * (1 - square) / square**2)
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * found, np.eye(size)]))
        stepped = b / c * found + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        least = min(1.0, least * (a + b * square) / (1 + c * square))
        change = np.linalg.norm(stepped - found)
        found = stepped
        if change < _EPS ** (1 / 3) and 1 - least < 10 * _EPS:
            break
    return found


def _split(matrix: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the invariant subspaces above and below ``shift``, if it parts them cleanly."""
    size = len(matrix)
    projector = (polar_factor(matrix - shift * np.eye(size)) + np.eye(size)) / 2
    projector = (projector + projector.T) / 2
    rank = round(np.trace(projector))
    if not 0 < rank < size:
        return None
    # A projected random basis spans the subspace; projecting it again removes rounding.
    basis = np.random.default_rng(0).standard_normal((size, rank))
    for _ in range(2):
        basis, _ = np.linalg.qr(projector @ basis)
    whole, _ = np.linalg.qr(basis, mode="complete")
    above, below = whole[:, :rank], whole[:, rank:]
    if np.linalg.norm(below.T @ matrix @ above) > 100 * size * _EPS * np.linalg.norm(matrix):
        return None
    return above, below


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    The polar factor of the matrix less a shift is its sign, and gives the
    projector on all eigenvectors above the shift. The matrix restricted to
    either subspace is split again, until single directions remain; subspaces
    beyond the wanted ones are left whole.
    """
    size = len(matrix)
    wanted = min(wanted, size)
    if wanted <= 0:
        return np.empty(0), np.empty((size, 0))
    centre = np.trace(matrix) / size
    if size == 1 or np.linalg.norm(matrix - centre * np.eye(size)) <= size * _EPS * np.linalg.norm(matrix):
        return np.diag(matrix)[:wanted].copy(), np.eye(size)[:, :wanted]
    # A shift that meets an eigenvalue does not part the subspaces; the next one will.
    spread = np.linalg.norm(matrix - centre * np.eye(size)) / np.sqrt(size)
    shifts = (centre + spread * t for t in np.append(0, np.random.default_rng(1).uniform(-1, 1, 100)))
    parts = next(filter(None, (_split(matrix, shift) for shift in shifts)))
    values, vectors = [], []
    for basis in parts:
        inner = basis.T @ matrix @ basis
        value, vector = leading_eigenpairs((inner + inner.T) / 2, wanted - sum(map(len, values)))
        values.append(value)
        vectors.append(basis @ vector)
    return np.concatenate(values), np.hstack(vectors)
