"""Minimum covariance determinant (MCD) estimation for a bounded block of vectors."""

import math
from functools import cache

import numpy as np

_REWEIGHTING_QUANTILE = 0.975
_MAD_SCALE_FACTOR = 1.4826


def estimate_robust_moments(
    vectors: np.ndarray, support_fraction: float
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the inlier count, mean and covariance from an MCD fit with ``support_fraction``.

    This is the reweighted estimate, scaled to be consistent for normal data. Covariances are always
    regularized before use, so constant dimensions and tiny blocks need no special handling.
    """
    dimensions = vectors.shape[1]
    mean, covariance = _mean_and_covariance(
        find_mcd_subset(vectors, math.ceil(support_fraction * len(vectors)))
    )
    distances = _squared_mahalanobis(
        vectors, mean, covariance * _consistency_factor(support_fraction, dimensions)
    )
    inliers = vectors[
        distances <= chi_square_quantile(_REWEIGHTING_QUANTILE, dimensions)
    ]
    mean, covariance = _mean_and_covariance(inliers)
    return (
        len(inliers),
        mean,
        covariance * _consistency_factor(_REWEIGHTING_QUANTILE, dimensions),
    )


def find_mcd_subset(vectors: np.ndarray, subset_size: int) -> np.ndarray:
    """Return the subset with the lowest covariance determinant found from a few deterministic starts."""
    candidates = (
        _run_concentration_steps(vectors, initial, subset_size)
        for initial in _initial_distances(vectors)
    )
    return min(candidates, key=lambda candidate: candidate[0])[1]


def regularize_covariance(covariance: np.ndarray) -> np.ndarray:
    """Add the identity to one or more covariances, so the variance is at least 1 in every direction."""
    return covariance + np.eye(covariance.shape[-1])


@cache
def chi_square_quantile(level: float, dimensions: int) -> float:
    """Return the squared Mahalanobis distance that covers a fraction ``level`` of normal vectors."""
    low, high = 0.0, 20.0 * dimensions + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, dimensions) < level
            else (low, middle)
        )
    return high


def _initial_distances(vectors: np.ndarray) -> list[np.ndarray]:
    """Return deterministic starting distances: three median-based and one classical Mahalanobis."""
    deviations = np.abs(vectors - np.median(vectors, axis=0))
    scaled = deviations / np.hypot(_MAD_SCALE_FACTOR * np.median(deviations, axis=0), 1)
    median_distances = [
        (deviations**2).sum(axis=1),
        (scaled**2).sum(axis=1),
        scaled.max(axis=1),
    ]
    return [
        *median_distances,
        _squared_mahalanobis(vectors, *_mean_and_covariance(vectors)),
    ]


def _run_concentration_steps(
    vectors: np.ndarray, distances: np.ndarray, subset_size: int
) -> tuple[float, np.ndarray]:
    """Refit to the ``subset_size`` nearest vectors until the determinant stops decreasing."""
    best_log_determinant = math.inf
    while True:
        subset = vectors[np.argsort(distances, kind="stable")[:subset_size]]
        mean, covariance = _mean_and_covariance(subset)
        log_determinant = np.linalg.slogdet(regularize_covariance(covariance)).logabsdet
        if log_determinant > best_log_determinant - 1e-12:
            return log_determinant, subset
        best_log_determinant = log_determinant
        distances = _squared_mahalanobis(vectors, mean, covariance)


def _mean_and_covariance(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = vectors.mean(axis=0)
    return mean, (vectors - mean).T @ (vectors - mean) / len(vectors)


def _squared_mahalanobis(
    vectors: np.ndarray, mean: np.ndarray, covariance: np.ndarray
) -> np.ndarray:
    centered = vectors - mean
    return (centered @ np.linalg.inv(regularize_covariance(covariance)) * centered).sum(
        axis=1
    )


def _consistency_factor(fraction: float, dimensions: int) -> float:
    """Return the factor that corrects a covariance fitted to the central ``fraction`` of normal data."""
    return fraction / _chi_square_cdf(
        chi_square_quantile(fraction, dimensions), dimensions + 2
    )


def _chi_square_cdf(value: float, dimensions: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, half_value = dimensions / 2, value / 2
    powers = (shape + term for term in range(int(2 * half_value) + 60))
    return sum(
        math.exp(power * math.log(half_value) - half_value - math.lgamma(power + 1))
        for power in powers
    )
