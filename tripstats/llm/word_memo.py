"""A cache of token ids per word, so that a worker encodes each distinct word roughly once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class WordCache:
    """Calls ``encode`` only on cache misses. Evicts the most recently added half when it exceeds ``max_bytes``."""

    def __init__(
        self, encode: Callable[[pa.BinaryArray], pa.ListArray], max_bytes: int = 2**26
    ) -> None:
        self._encode, self._max_bytes = encode, max_bytes
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the list of token ids for each word. ``words`` may contain duplicates."""
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        dict_encoded = words.cast(pa.binary()).dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        misses = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        if len(misses):
            self._ids = pa.concat_arrays([self._ids, self._encode(misses)])
            self._words = pa.concat_arrays([self._words, misses])
        return self._ids.take(cache_indices).take(dict_encoded.indices)
