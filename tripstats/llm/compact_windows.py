"""Compact windows (Peng, Wang and Deng 2023): all sufficiently long passages of a text, grouped by MinHash."""

import math
from typing import NamedTuple

import numpy as np

from tripstats.llm.arrays import Words, mix64, rolling_hashes

WORD_CODE_DTYPE = np.dtype("<u2")
_HASH_BASE = 0x9E3779B97F4A7C15


class MatchSettings(NamedTuple):
    """Thresholds for near-duplicate passages, and the number of hash functions used to find them."""

    min_words: int
    shingle_words: int
    similarity: float
    hashes: int
    min_shared: int

    @property
    def width(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def enough(self) -> int:
        """The number of shingles two minimum-length passages must share to reach the Jaccard similarity threshold."""
        return math.ceil(
            2 * self.width * self.similarity / (1 + self.similarity) - 1e-9
        )

    @property
    def multipliers(self) -> np.ndarray:
        """The multiplier that each hash function applies to a shingle hash."""
        return mix64(np.arange(1, self.hashes + 1, dtype=np.uint64)) | np.uint64(1)


class Windows(NamedTuple):
    """Compact windows for a batch of texts, as parallel arrays. Positions are shingle offsets across the whole batch.

    A window's minimum-length passages span ``starts`` to ``ends`` and share the MinHash (``signatures``) at its centre.
    Its context spans ``lows`` to ``highs`` and covers every minimum-length passage containing the centre. ``wordings``
    holds the hash of that context.
    """

    owners: np.ndarray
    functions: np.ndarray
    signatures: np.ndarray
    wordings: np.ndarray
    starts: np.ndarray
    centres: np.ndarray
    ends: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def take(self, indexer: np.ndarray) -> "Windows":
        """Select windows by index array or boolean mask."""
        return Windows(*(values[indexer] for values in self))


def compute_word_codes(words: Words) -> np.ndarray:
    """Truncate word hashes to the 16-bit codes used for comparison. The collision probability is 1 in 65,536."""
    return words.hashes.astype(WORD_CODE_DTYPE)


def hash_shingles(codes: np.ndarray, settings: MatchSettings) -> np.ndarray:
    """Hash the shingle that starts at each word."""
    return rolling_hashes(codes.astype(np.uint64), settings.shingle_words)


def compute_text_windows(words: Words, settings: MatchSettings) -> Windows:
    """Compute the compact windows of a batch of texts for every hash function."""
    shingles = hash_shingles(compute_word_codes(words), settings)
    width = settings.width
    bounds = np.searchsorted(words.starts, words.text_starts)
    text_starts = bounds[:-1]
    text_ends = bounds[1:] - settings.shingle_words + 1
    trees = [
        np.stack(find_compact_windows(shingles * m, text_starts, text_ends, width))
        for m in settings.multipliers
    ]
    hash_idx = np.repeat(np.arange(settings.hashes), [tree.shape[1] for tree in trees])
    left, centres, right = np.hstack(trees)
    text_idx = words.owners[centres]
    lows = np.maximum(text_starts[text_idx], centres - width + 1)
    highs = np.minimum(text_ends[text_idx], centres + width)

    # Compute a polynomial hash of each context, normalized so that the centre has exponent zero.
    powers, inverses = (
        np.cumprod(np.full(shingles.size, pow(_HASH_BASE, sign, 2**64), np.uint64))
        for sign in (1, -1)
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(shingles * powers))
    signatures = shingles[centres] * settings.multipliers[hash_idx]
    ctx_hashes = mix64(
        (prefix_sums[highs] - prefix_sums[lows]) * inverses[centres] + signatures
    )
    starts = np.maximum(left, lows)
    ends = np.minimum(right, highs)
    return Windows(
        text_idx,
        hash_idx,
        signatures.view("i8"),
        ctx_hashes.view("i8"),
        starts,
        centres,
        ends,
        lows,
        highs,
    )


def find_compact_windows(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(left, centre, right)`` for the nodes of each range's Cartesian tree that span at least ``width``.

    The ranges must be in ascending order. Every subrange of ``[left, right)`` that contains ``centre`` has its minimum
    hash there. Hashes are compared by their upper 32 bits with ties broken by leftmost position, so identical passages
    have their centre at the same word.
    """
    keys = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
        hashes.size, dtype=np.uint64
    )
    minima, span = keys, 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    is_wide_enough = ends - starts >= width
    starts = starts[is_wide_enough]
    ends = ends[is_wide_enough]
    # A node is wide enough if and only if it is the minimum of some sliding window of that width.
    bounds = np.concatenate(
        [[0], np.column_stack([starts, ends - width + 1]).ravel(), [minima.size]]
    )
    minima = minima[
        np.repeat(np.arange(bounds.size - 1) % 2 == 1, np.diff(bounds))
    ].astype(np.uint32)
    centres = np.append(minima[:1], minima[1:][minima[1:] != minima[:-1]]).astype(
        np.int64
    )

    # A node ends at the nearest smaller hash on each side, which is an ancestor and therefore also wide enough.
    prev_smaller = _find_previous_smaller(keys[centres])
    next_smaller = centres.size - 1 - _find_previous_smaller(keys[centres][::-1])[::-1]
    range_idx = np.searchsorted(starts, centres, "right") - 1
    left = np.maximum(starts[range_idx], np.append(centres, -1)[prev_smaller] + 1)
    return (
        left,
        centres,
        np.minimum(ends[range_idx], np.append(centres, hashes.size)[next_smaller]),
    )


def _find_previous_smaller(keys: np.ndarray) -> np.ndarray:
    """Return the index of the nearest smaller key before each key, or -1, using binary lifting on a sparse table."""
    sparse_table, span = {1: keys}, 1
    while 2 * span < keys.size:
        minima = sparse_table[span]
        sparse_table[2 * span] = np.concatenate(
            [minima[:span], np.minimum(minima[span:], minima[:-span])]
        )
        span *= 2
    nearest = np.arange(-1, keys.size - 1)
    for span, minima in reversed(sparse_table.items()):
        nearest = np.maximum(nearest - span * (minima[nearest] > keys), -1)
    return nearest
