"""NumPy helpers for processing batches of rows inside a task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes of text per slice, small enough for the derived arrays to fit in the CPU cache.
SLICE_BYTES = 2**18

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to each 64-bit value."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def find_group_starts(keys: np.ndarray) -> np.ndarray:
    """Return, for each element, the start index of its run of equal keys."""
    return np.maximum.accumulate(np.arange(keys.size) * (keys != np.roll(keys, 1)))


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by a numeric key so that no group spans two batches. Group sizes must be bounded."""
    pending = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        if last_group_start := np.searchsorted(keys, keys[-1]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every sliding window of ``window_size`` consecutive hashes."""
    num_windows = max(hashes.size - window_size + 1, 0)
    window_hashes = np.zeros(num_windows, np.uint64)
    for offset in range(window_size):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += hashes[offset : offset + num_windows]
    return mix64(window_hashes)


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return the eight bytes starting at each offset as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the values between consecutive offsets, without copying the values."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), offsets.size - 1, buffers)


def get_binary_buffers(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and row offsets (including the end offset) of a binary array that has no nulls."""
    if not len(array):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    array = array.cast(pa.large_binary())
    offsets = np.frombuffer(array.buffers()[1], np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return (
        np.frombuffer(array.buffers()[2], np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, list[bytes]]]:
    """Yield ``(start_row, texts)`` chunks of about ``slice_bytes`` from a binary column, treating null as empty."""
    start_row, chunk, chunk_bytes = 0, [], 0
    for text in texts.to_pylist():
        chunk.append(text or b"")
        chunk_bytes += len(chunk[-1]) + 256
        if chunk_bytes >= slice_bytes:
            yield start_row, chunk
            start_row = start_row + len(chunk)
            chunk = []
            chunk_bytes = 0
    if chunk:
        yield start_row, chunk


class Words(NamedTuple):
    """Word offsets and hashes for a batch of texts, which are stored space-separated in ``data``."""

    data: np.ndarray
    text_starts: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


def split_words(texts: list[bytes]) -> Words:
    """Find and hash every word without creating a Python object per word."""
    joined = b" ".join([b"", *texts, b""])
    data = np.frombuffer(joined, np.uint8)
    is_whitespace = (data == 32) | (data - np.uint8(9) <= 4)
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, text_starts))
    )

    blocks = sliding_uint64_view(joined)

    def hash_block(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        excess_bits = (np.maximum(8 - remaining_bytes, 0) * 8).astype(np.uint64)
        return mix64(
            mix64(blocks[positions] << excess_bits) + remaining_bytes.astype(np.uint64)
        )

    hashes = hash_block(starts, ends - starts)
    long_word_idx = np.flatnonzero(ends - starts > 8)
    extra_blocks = (ends[long_word_idx] - starts[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, extra_blocks)
    positions = starts[word_idx] + 8 * concat_ranges(
        np.ones_like(extra_blocks), extra_blocks
    )
    np.add.at(hashes, word_idx, hash_block(positions, ends[word_idx] - positions))
    return Words(data, text_starts, text_idx, starts, ends, hashes)


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each index pair in place (union-find). ``roots`` maps each index to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
