"""The studentized range: the range of k standard normal values divided by an independent standard deviation estimate.

Both of its integrals have smooth, fast-decaying integrands, so equally spaced nodes give about 12 digits of accuracy.
All arguments are float arrays of equal length.
"""

import math

import numpy as np


def tail(q: np.ndarray, means: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Return P(Q > q); NaN for fewer than two means or less than one degree of freedom."""
    result = np.full(q.size, np.nan)
    for indices, tail_fn in _tail_functions(means, dof):
        result[indices] = tail_fn(q[indices])
    return result


def quantile(probability: np.ndarray, means: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Solve P(Q <= q) = probability for q by bisection on log q, followed by linear interpolation."""
    result = np.full(probability.size, np.nan)
    for indices, tail_fn in _tail_functions(means, dof):
        target_tail = 1 - probability[indices]
        low, width = np.full(indices.size, -16.0), 32.0
        while width > 1e-6:
            width /= 2
            low += width * (tail_fn(np.exp(low + width)) > target_tail)
        tail_at_low = tail_fn(np.exp(low))
        tail_at_high = tail_fn(np.exp(low + width))
        result[indices] = np.exp(
            low + width * (tail_at_low - target_tail) / (tail_at_low - tail_at_high)
        )
    return result


def _tail_functions(means, dof):
    """Yield the indices of rows that share a quadrature rule, with their tail probability function."""
    for count in np.unique(means[means >= 2]):
        # P(range > w) is bounded by count^2 * exp(-w^2 / 4), which is 1e-16 at max_width. With more values the tail
        # also decays more steeply, and needs a higher polynomial degree.
        max_width = 2 * math.sqrt(2 * math.log(count) + 37)
        degree = 80 + math.ceil(15 * math.log(count))
        range_tail = np.polynomial.Chebyshev.interpolate(
            _normal_range_tail, degree, (0, max_width), (count,)
        )
        for num_nodes, dof_mask in ((640, (dof >= 1) & (dof < 50)), (64, dof >= 50)):
            indices = np.flatnonzero(dof_mask & (means == count))
            if indices.size:
                yield indices, _average_over_scale(
                    range_tail, dof[indices, None], num_nodes
                )


def _normal_range_tail(widths, count):
    z, step = np.linspace(-9, 9, 181, retstep=True)
    erfc = np.vectorize(math.erfc)
    interval_prob = (
        erfc(-z / math.sqrt(2)) - erfc((widths[:, None] - z) / math.sqrt(2))
    ) / 2
    return 1 - count * step * interval_prob ** (count - 1) @ np.exp(
        -z * z / 2
    ) / math.sqrt(math.tau)


def _average_over_scale(range_tail, dof, num_nodes):
    high = np.minimum(6 / np.sqrt(dof), 2.3)
    low = -6 / np.sqrt(dof) - 28 / dof
    log_scale = low + (high - low) * np.linspace(0, 1, num_nodes)
    weights = np.exp(dof * (log_scale - np.expm1(2 * log_scale) / 2))

    def tail_fn(q):
        widths = np.minimum(q[:, None] * np.exp(log_scale), range_tail.domain[1])
        return np.clip(np.average(range_tail(widths), axis=1, weights=weights), 0, 1)

    return tail_fn
