"""Invert the small symmetric matrices aggregated during model fitting."""

from __future__ import annotations

import numpy as np

_RANK_TOLERANCE = 1e-12


def invert_symmetric(matrix: np.ndarray) -> tuple[np.ndarray, int]:
    """Return a generalised inverse and the rank of a positive semi-definite matrix.

    The matrix is scaled to a unit diagonal first, so collinearity detection does not depend on the
    units of the predictors.
    """
    if not np.isfinite(matrix).all():
        return np.full_like(matrix, np.nan), 0
    scale = np.sqrt(np.diag(matrix))
    scale[scale == 0] = 1
    eigenvalues, eigenvectors = np.linalg.eigh(matrix / np.outer(scale, scale))
    is_nonzero = eigenvalues > _RANK_TOLERANCE * eigenvalues.max(initial=0)
    basis = eigenvectors[:, is_nonzero] / scale[:, None]
    return (basis / eigenvalues[is_nonzero]) @ basis.T, int(is_nonzero.sum())
