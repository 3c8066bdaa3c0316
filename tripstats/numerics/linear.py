"""Solvers for the small linear systems left after Spark aggregates a regression's rows into sufficient statistics."""

import numpy as np

# Relative tolerances below which a variance, eigenvalue or residual is rounding error and is treated as zero.
_VARIANCE_TOLERANCE = 1e-24
_EIGENVALUE_TOLERANCE = 1e-11
_RESIDUAL_TOLERANCE = 1e-13


def invert_if_nonsingular(matrix: np.ndarray) -> np.ndarray | None:
    """Invert a symmetric cross-product matrix, or return None if it is singular. The check is scale-invariant."""
    diagonal = np.diag(matrix)
    if not (np.isfinite(matrix).all() and (diagonal > 0).all()):
        return None
    scale = np.outer(np.sqrt(diagonal), np.sqrt(diagonal))
    if np.linalg.eigvalsh(matrix / scale)[0] < _EIGENVALUE_TOLERANCE:
        return None
    return np.linalg.inv(matrix / scale) / scale


def symmetric_from_upper_triangle(upper_triangle: np.ndarray, size: int) -> np.ndarray:
    """Build a symmetric matrix from its upper triangle, given in row-major order."""
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


def least_squares(n: int, means: np.ndarray, covariances: np.ndarray) -> tuple:
    """Return ``(coefficients, std_errors, r_squared, rmse)`` from moments whose last variable is the response."""
    covariance = symmetric_from_upper_triangle(covariances, len(means))
    has_variance = np.diag(covariance) > _VARIANCE_TOLERANCE * means**2
    covariance *= np.outer(has_variance, has_variance)
    inverse = invert_if_nonsingular(covariance[:-1, :-1])
    if inverse is None:
        return None, None, None, None

    x_means = means[:-1]
    cov_xy = covariance[:-1, -1]
    total_var = covariance[-1, -1]
    slopes = inverse @ cov_xy
    residual_var = total_var - slopes @ cov_xy
    residual_var = (
        residual_var if residual_var > _RESIDUAL_TOLERANCE * total_var else 0.0
    )
    dof = n - len(means)
    unscaled_var = np.append(1 + x_means @ inverse @ x_means, np.diag(inverse))
    return (
        np.append(means[-1] - slopes @ x_means, slopes),
        np.sqrt(unscaled_var * residual_var / dof) if dof > 0 else None,
        1 - residual_var / total_var if total_var > 0 else None,
        np.sqrt(residual_var),
    )
