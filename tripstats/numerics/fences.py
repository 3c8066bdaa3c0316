"""Iterative outlier trimming of one group's frequency table at its upper Tukey fence."""

import numpy as np


def trim_until_stable(
    values: np.ndarray, weights: np.ndarray, reach: float
) -> tuple[int, int, float, float]:
    """Repeatedly drop values above ``Q3 + reach * IQR`` and return ``(retained_count, passes, fence, mean)``.

    ``values`` must be sorted ascending. Trimming only removes the largest values, so each pass takes just a few binary
    searches over the cumulative weights.
    """
    cum_weights = np.cumsum(weights)
    size, passes = len(values), 0
    while True:
        positions = (cum_weights[size - 1] - 1) * np.array([0.25, 0.75])
        lower, upper = values[
            cum_weights.searchsorted([np.floor(positions), np.ceil(positions)], "right")
        ]
        q1, q3 = lower + (upper - lower) * (positions % 1)
        fence = q3 + reach * (q3 - q1)
        num_inliers = values.searchsorted(fence, "right")
        if num_inliers >= size:
            return (
                cum_weights[size - 1],
                passes,
                fence,
                values[:size] @ weights[:size] / cum_weights[size - 1],
            )
        size, passes = num_inliers, passes + 1
