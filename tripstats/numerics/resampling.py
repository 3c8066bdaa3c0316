"""Bootstrap resampling of one frequency table. A resample is a row of counts: how often each entry was drawn."""

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np

# Resamples are drawn in slices of about this many counts, so that each slice fits in the CPU cache.
_COUNTS_PER_SLICE = 1 << 16
# Drawing an entry's count costs as much as drawing this many individual rows. Entries up to this weight are pooled.
_POOLING_WEIGHT_THRESHOLD = 10


def random_stream(*keys: int) -> np.random.Generator:
    """Return a deterministic random generator seeded only by ``keys``."""
    return np.random.default_rng([int(key) % 2**64 for key in keys])


def count_distinct_pairs(
    x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (x, y) pairs in ascending order, with their counts."""
    order = np.lexsort((y, x))
    x, y = x[order], y[order]
    run_starts = np.flatnonzero(
        np.concatenate([[True], (x[1:] != x[:-1]) | (y[1:] != y[:-1])])
    )
    return x[run_starts], y[run_starts], np.diff(run_starts, append=x.size)


def draw_counts(
    rng: np.random.Generator, weights: np.ndarray, sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield count matrices whose rows are resamples with replacement, one for each of ``sizes``, in order.

    One multinomial draw splits a resample between each high-weight entry and a pool of all low-weight entries, which is
    then sampled row by row. This is exact for any table size, and its cost scales with entries rather than rows.
    """
    num_entries = len(weights)
    is_pooled = weights <= _POOLING_WEIGHT_THRESHOLD
    unpooled = np.flatnonzero(~is_pooled)
    pool = np.repeat(np.flatnonzero(is_pooled), weights[is_pooled])
    probabilities = np.append(pool.size, weights[unpooled]) / weights.sum()
    slice_size = max(1, _COUNTS_PER_SLICE // num_entries)
    for start in range(0, len(sizes), slice_size):
        allocation = rng.multinomial(sizes[start : start + slice_size], probabilities)
        sampled_indices = pool[rng.integers(pool.size, size=allocation[:, 0].sum())]
        sampled_indices += np.repeat(
            np.arange(len(allocation)) * num_entries, allocation[:, 0]
        )
        counts = np.bincount(
            sampled_indices, minlength=len(allocation) * num_entries
        ).reshape(-1, num_entries)
        counts[:, unpooled] = allocation[:, 1:]
        yield counts


def resampled_sums(
    key: int,
    resamples: int,
    x: np.ndarray,
    y: np.ndarray,
    weights: np.ndarray,
    shard: int = 0,
    shard_sizes: np.ndarray | None = None,
) -> np.ndarray:
    """Return the sums of 1, x, y, xx, xy and yy over one shard of a group, for the original data then each resample.

    All shards of a group compute the same multinomial allocation of a resample's draws, so their sample sizes add up to
    exactly the group size without any coordination.
    """
    sizes = np.full(resamples, weights.sum())
    if shard_sizes is not None:
        allocations = draw_counts(
            random_stream(key), shard_sizes, np.full(resamples, shard_sizes.sum())
        )
        sizes = np.concatenate(
            [allocation[:, shard].copy() for allocation in allocations]
        )
    terms = np.column_stack([np.ones_like(x), x, y, x * x, x * y, y * y])
    count_matrices = draw_counts(random_stream(key, shard + 1), weights, sizes)
    return np.vstack(
        [weights @ terms, *(counts.astype(float) @ terms for counts in count_matrices)]
    ).ravel()


def correlations(sums: np.ndarray) -> np.ndarray:
    """Return Pearson's r for each set of six sums from ``resampled_sums``; NaN where a variable is constant."""
    n, x, y, xx, xy, yy = sums.reshape(-1, 6).T
    scaled_var_x = n * xx - x * x
    scaled_var_y = n * yy - y * y
    has_variance = (scaled_var_x > 1e-14 * n * xx) & (scaled_var_y > 1e-14 * n * yy)
    return np.clip(
        (n * xy - x * y)
        / np.sqrt(np.where(has_variance, scaled_var_x * scaled_var_y, np.nan)),
        -1,
        1,
    )


def weighted_median(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the median of each resample of ascending ``values``, averaging the middle two for even sample sizes."""
    cum_counts = counts.cumsum(axis=1)
    n = cum_counts[:, -1:]
    return (
        values[(cum_counts > (n - 1) // 2).argmax(axis=1)]
        + values[(cum_counts > n // 2).argmax(axis=1)]
    ) / 2


def percentile_rank(m: int, probability: float) -> float:
    """Return the fractional rank, from 1 to m, of a percentile among m replicates.

    Interpolates between the ranks around ``(m + 1) * probability`` on the normal scale (Davison and Hinkley 1997).
    """
    rank = int((m + 1) * probability)
    if not 0 < rank < m:
        return float(min(rank + 1, m))
    z_low, z_target, z_high = map(
        NormalDist().inv_cdf, (rank / (m + 1), probability, (rank + 1) / (m + 1))
    )
    return rank + max((z_target - z_low) / (z_high - z_low), 0.0)


def sort_finite_values(replicates: np.ndarray) -> np.ndarray:
    """Return the finite replicates in ascending order."""
    return np.sort(replicates[np.isfinite(replicates)])
