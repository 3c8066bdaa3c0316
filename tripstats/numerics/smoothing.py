"""Gaussian kernel density estimation for a small array of values."""

import math

import numpy as np

# Silverman's rule of thumb: bandwidth = 0.9 * min(stddev, IQR / 1.34) * n^-0.2.
BANDWIDTH_FACTOR = 0.9
NORMAL_IQR = 1.34

# A spread below this tolerance is treated as rounding error.
_SPREAD_TOLERANCE = 1e-9
# Linear binning splits each value between its two nearest knots. With this many knots per bandwidth, the error is under
# 0.4% of the peak density.
_KNOTS_PER_BANDWIDTH = 6


def density_curve(
    values: np.ndarray, num_points: int
) -> tuple[float, float, float, np.ndarray]:
    """Return ``(minimum, maximum, bandwidth, densities)`` for ascending values; densities are NaN without spread."""
    if not values.size:
        return np.nan, np.nan, np.nan, np.full(num_points, np.nan)
    minimum, q1, q3, maximum = np.interp(
        [0, 0.25, 0.75, 1], np.linspace(0, 1, values.size), values
    )
    stddev = values.std(ddof=1) if values.size > 1 else np.nan
    spread = (
        stddev if q3 - q1 < _SPREAD_TOLERANCE else min(stddev, (q3 - q1) / NORMAL_IQR)
    )
    bandwidth = BANDWIDTH_FACTOR * spread * values.size**-0.2
    if not bandwidth >= _SPREAD_TOLERANCE:
        return minimum, maximum, bandwidth, np.full(num_points, np.nan)

    step = (maximum - minimum) / (num_points - 1)
    kernel_sums = _sum_kernels(
        (values - minimum) / bandwidth, bandwidth / step, num_points
    )
    return (
        minimum,
        maximum,
        bandwidth,
        kernel_sums / (values.size * bandwidth * math.sqrt(math.tau)),
    )


def _sum_kernels(offsets, width, num_points):
    """Sum the kernels at each grid point. ``offsets`` are in bandwidths; ``width`` is the bandwidth in grid steps."""
    left, fraction = np.divmod(offsets * _KNOTS_PER_BANDWIDTH, 1)
    knots, knot_indices = np.unique(
        np.concatenate([left, left + 1]), return_inverse=True
    )
    mass = np.bincount(knot_indices, np.concatenate([1 - fraction, fraction]))[:, None]
    positions = knots[:, None] * width / _KNOTS_PER_BANDWIDTH
    span = min(2 * math.ceil(7 * width) + 1, num_points)
    window = np.clip(
        np.rint(positions).astype(int) - span // 2, 0, num_points - span
    ) + np.arange(span)
    return np.bincount(
        window.ravel(),
        (mass * np.exp(-(((window - positions) / width) ** 2) / 2)).ravel(),
        num_points,
    )
