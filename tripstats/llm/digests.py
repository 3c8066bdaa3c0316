"""Similarity digests from statistically improbable features (Roussev 2010).

Each 64-byte window of a text is assigned an entropy class, and classes that are rarer in the corpus get higher
precedence. A window is selected as a feature if it has the highest precedence in enough of its neighbourhoods. A text's
features are inserted into a chain of small Bloom filters, and digests are compared by the bit overlap of their filters.
"""

import base64
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from tripstats.functions import ColumnOrName, as_column
from tripstats.llm.arrays import (
    SLICE_BYTES,
    sliding_uint64_view,
    mix64,
    concat_ranges,
    iter_text_slices,
)

WINDOW_BYTES = 64
ENTROPY_CLASSES = 1001
# A feature must be the rarest window in at least this many neighbourhoods of WINDOW_BYTES consecutive windows.
MIN_POPULARITY = 16
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5

# Overlap within this many standard deviations of the expected random overlap is treated as zero.
_NOISE_THRESHOLD = 4
_FILTER_PAIR_BATCH_SIZE = 2**15


def fit_precedence(docs: DataFrame) -> np.ndarray:
    """Rank the entropy classes by their window count across the ``text`` column, rarest first.

    Digests are only comparable if built with the same ranks, so store the ranks with the digests. Windows with
    near-zero entropy, such as horizontal rules and padding, rank last regardless of frequency.
    """

    def count_entropy_classes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        histogram = np.zeros(ENTROPY_CLASSES, np.int64)
        for batch in batches:
            for _, texts in iter_text_slices(batch["text"]):
                data, starts, counts = _concat_with_padding(texts)
                classes = compute_entropy_classes(data)
                text_classes = np.concatenate(
                    [
                        classes[start : start + count]
                        for start, count in zip(starts, counts)
                    ]
                )
                histogram += np.bincount(text_classes, minlength=ENTROPY_CLASSES)
        yield pa.record_batch(
            {"entropy": np.flatnonzero(histogram), "windows": histogram[histogram > 0]}
        )

    partial_counts = docs.select(col("text").cast("binary")).mapInArrow(
        count_entropy_classes, "entropy long, windows long"
    )
    totals = np.zeros(ENTROPY_CLASSES)
    for entropy, window_count in (
        partial_counts.groupBy("entropy").sum("windows").collect()
    ):
        totals[entropy] = window_count
    totals[: ENTROPY_CLASSES // 10] = np.inf
    return np.argsort(np.argsort(totals, kind="stable"))


def compute_digests(texts: Sequence[ColumnOrName], precedence: np.ndarray) -> Column:
    """Return an array with one Base64 digest per text column. Duplicate texts in a batch are digested only once.

    A digest depends only on the full text and the precedence ranks. Null is treated as an empty string. Texts shorter
    than one window are padded, so every digest has at least one feature.
    """

    @arrow_udf("array<string>")
    def digest(*columns: pa.Array) -> pa.Array:
        encoded = pa.concat_arrays(columns).dictionary_encode()
        chains = (
            chain
            for _, chunk in iter_text_slices(encoded.dictionary)
            for chain in _build_bloom_filter_chains(chunk, precedence)
        )
        digests = pa.array(map(base64.b64encode, chains), pa.binary()).cast(pa.string())
        indices = encoded.indices.to_numpy().reshape(len(columns), -1).T.ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, indices.size + 1, len(columns), np.int32),
            digests.take(indices),
        )

    return digest(
        *(coalesce(as_column(text), lit("")).cast("binary") for text in texts)
    )


def likeness(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return the fraction of bits (0 to 1) that two digests share beyond chance, or null if either is null.

    Identical digests score 1, texts that share half their content about 0.5, and unrelated texts 0. Only whole windows
    match, so texts under 128 bytes that share just one half also score 0. Filters are compared pairwise, so runtime
    grows with the product of the text lengths: two 1 MB texts produce about 15,000 filter pairs.
    """

    @arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.to_pylist(), right.to_pylist())
        return pa.array(
            [_compute_similarity(a, b) if a and b else None for a, b in pairs],
            pa.float64(),
        )

    return compare(first, second)


def compute_entropy_classes(data: bytes) -> np.ndarray:
    """Return the Shannon entropy of the window at each byte offset, in thousandths of the maximum entropy."""
    offsets = range(0, len(data) - WINDOW_BYTES + 1, SLICE_BYTES)
    return np.concatenate(
        [
            _rolling_entropy(data[start : start + SLICE_BYTES + WINDOW_BYTES - 1])
            for start in offsets
        ]
    )


def _rolling_entropy(data: bytes) -> np.ndarray:
    """Compute entropy from a rolling sum of c * log2(c) over byte counts c, in fixed point to avoid rounding drift."""
    values = np.frombuffer(data, np.uint8)
    matches_before = np.zeros(values.size, np.uint8)
    matches_after = np.zeros(values.size, np.uint8)
    for lag in range(1, WINDOW_BYTES):
        is_match = (values[lag:] == values[:-lag]).view(np.uint8)
        matches_before[lag:] += is_match
        matches_after[:-lag] += is_match
    counts = np.arange(WINDOW_BYTES + 1)
    terms = counts * np.log2(np.maximum(counts, 1))
    terms = np.rint(terms / terms[-1] * ((ENTROPY_CLASSES - 1) << 16)).astype(np.int32)
    increments = np.diff(terms)
    deltas = increments.take(matches_before)
    deltas[WINDOW_BYTES:] -= increments.take(matches_after[:-WINDOW_BYTES])
    return (
        (terms[-1] - np.cumsum(deltas, dtype=np.int32)[WINDOW_BYTES - 1 :]) >> 16
    ).astype(np.int16)


def _concat_with_padding(texts: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Concatenate texts with padding around each. Return the buffer and each text's start offset and window count."""
    padded = [text.ljust(WINDOW_BYTES, b"\xff") for text in texts]
    sizes = np.array([len(text) for text in padded])
    starts = np.cumsum(sizes + WINDOW_BYTES) - sizes
    return (
        bytes(WINDOW_BYTES).join([b"", *padded, b""]),
        starts,
        sizes - WINDOW_BYTES + 1,
    )


def _select_features(ranks: np.ndarray) -> np.ndarray:
    """Return positions of windows ranked first in at least ``MIN_POPULARITY`` neighbourhoods (leftmost on ties)."""
    position_bits = (SLICE_BYTES + 2 * WINDOW_BYTES).bit_length()
    selected = []
    for start in range(0, ranks.size, SLICE_BYTES):
        chunk = ranks[start : start + SLICE_BYTES + WINDOW_BYTES + MIN_POPULARITY]
        minima = chunk.astype(np.uint32) << position_bits | np.arange(
            chunk.size, dtype=np.uint32
        )
        for level in range(WINDOW_BYTES.bit_length() - 1):
            minima = np.minimum(minima[: -(1 << level)], minima[1 << level :])
        shifted_minima = minima[MIN_POPULARITY - 1 :]
        is_popular = shifted_minima == minima[: shifted_minima.size]
        is_popular[1:] &= ~is_popular[:-1]
        selected.append(
            start
            + (shifted_minima[is_popular] & (1 << position_bits) - 1).astype(np.int64)
        )
    positions = np.concatenate(selected)
    return positions[np.diff(positions, prepend=-1) > 0]


def _build_bloom_filter_chains(
    texts: list[bytes], precedence: np.ndarray
) -> list[bytes]:
    data, starts, counts = _concat_with_padding(texts)
    all_ranks = precedence.astype(np.int16).take(compute_entropy_classes(data))
    ranks = np.full(all_ranks.size, ENTROPY_CLASSES, np.int16)
    for start, count in zip(starts, counts):
        ranks[start : start + count] = all_ranks[start : start + count]
    positions = _select_features(ranks)
    positions = positions[ranks[positions] < ENTROPY_CLASSES]
    text_indices = np.searchsorted(starts, positions, "right") - 1

    blocks = sliding_uint64_view(data)
    hashes = np.ones(positions.size, np.uint64)
    for offset in range(0, WINDOW_BYTES, 8):
        hashes = mix64(hashes + blocks[positions + offset])
    unique_indices = np.sort(
        np.unique(hashes + text_indices.astype(np.uint64), return_index=True)[1]
    )
    hashes = hashes[unique_indices]
    text_indices = text_indices[unique_indices]

    feature_counts = np.bincount(text_indices, minlength=len(texts))
    chain_offsets = np.concatenate(
        [[0], np.cumsum(-(-feature_counts // FEATURES_PER_FILTER))]
    )
    filter_indices = (
        chain_offsets[text_indices]
        + concat_ranges(np.zeros_like(feature_counts), feature_counts)
        // FEATURES_PER_FILTER
    )
    bits = np.zeros((chain_offsets[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit_indices = np.divmod(hashes, np.uint64(FILTER_BITS))
        bits[filter_indices, bit_indices] = True
    packed = np.packbits(bits, axis=1)
    return [
        packed[begin:end].tobytes()
        for begin, end in zip(chain_offsets, chain_offsets[1:])
    ]


def _compute_similarity(first: str, second: str) -> float:
    if first == second:
        return 1.0
    a, b = (
        np.frombuffer(base64.b64decode(digest), np.uint64).reshape(
            -1, FILTER_BITS // 64
        )
        for digest in (first, second)
    )
    a_popcounts, b_popcounts = (
        np.bitwise_count(chain).sum(axis=1, dtype=np.float64) for chain in (a, b)
    )
    return (
        _estimate_shared_bits(a, a_popcounts, b, b_popcounts)
        + _estimate_shared_bits(b, b_popcounts, a, a_popcounts)
    ) / (a_popcounts.sum() + b_popcounts.sum())


def _estimate_shared_bits(
    left: np.ndarray,
    left_popcounts: np.ndarray,
    right: np.ndarray,
    right_popcounts: np.ndarray,
) -> float:
    """Estimate how many set bits in ``left`` come from features that are also in ``right``.

    An insertion shifts features along a chain, so each left filter is scored against its best pair of adjacent right filters.
    """
    total = 0.0
    fill_ratio = right_popcounts / FILTER_BITS
    batch_size = max(_FILTER_PAIR_BATCH_SIZE // len(right), 1)
    for start in range(0, len(left), batch_size):
        popcounts = left_popcounts[start : start + batch_size, None]
        overlap = np.bitwise_count(left[start : start + batch_size, None] & right).sum(
            axis=2
        )
        excess = overlap - popcounts * fill_ratio
        unset_ratio = 1 - (popcounts + right_popcounts - overlap) / FILTER_BITS
        noise_floor = _NOISE_THRESHOLD * np.sqrt(
            popcounts * fill_ratio * (1 - fill_ratio) * (1 - popcounts / FILTER_BITS)
        )
        shared_bits = np.where(
            excess > np.maximum(noise_floor, BITS_PER_FEATURE / 2),
            excess / unset_ratio,
            0.0,
        )
        shared_bits[:, 1:] += shared_bits[:, :-1].copy()
        total += np.minimum(shared_bits.max(axis=1), popcounts[:, 0]).sum()
    return total
