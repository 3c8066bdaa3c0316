"""Detect and collapse periodic runs (tandem repeats) in text with a seed-and-extend search.

A run of period q matches itself at a lag of q words, with a guaranteed minimum overlap. Word n-grams of that length are
indexed, and two occurrences of an n-gram in a document form a seed on the diagonal for their lag. Each seed is extended
in both directions, and coverage is tracked per diagonal to skip later seeds in the same run.

Longer periods guarantee longer overlaps, so the index is rebuilt with n-grams of twice the length each time the period
doubles. An n-gram at least as long as a run's period next occurs exactly one period later, so only consecutive
occurrences need to be paired. A text of n words therefore has at most n log n seeds, however repetitive it is.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_type

from tripstats.llm.arrays import (
    Words,
    mix64,
    rolling_hashes,
    split_words,
    iter_text_slices,
)
from tripstats.llm.frames import (
    restore_input_columns,
    alias_input_columns,
    remove_spans,
)
from tripstats.operators.columns import with_column_evaluated_once

_RUN_TYPE = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
_SPAN_TYPE = pa.struct([(name, pa.int32()) for name in ("start", "end")])
_RESULT_TYPE = pa.struct(
    [("runs", pa.list_(_RUN_TYPE)), ("spans", pa.list_(_SPAN_TYPE))]
)
# The first code points that take 1, 2, 3 and 4 bytes in UTF-8.
_UTF8_LENGTH_THRESHOLDS = (0, 0x80, 0x800, 0x10000)

Run = tuple[int, int, int]


def collapse_periodic_runs(
    docs: DataFrame,
    min_words: int = 24,
    min_repeats: int = 3,
    by_characters: bool = False,
) -> DataFrame:
    """Collapse each periodic run in ``text`` to its first period, and add ``runs`` and ``spans`` columns.

    A run is a maximal word sequence that repeats every ``period`` words and has no smaller period. It must have at
    least ``min_words`` words and ``min_repeats`` periods. Runs may overlap and nest; a word is removed if it is past
    the first period of any run containing it. Runs are sorted by ``start`` (a zero-based word index), then by period.
    ``spans`` lists the removed UTF-8 byte ranges, including the whitespace before each removed word.

    ``by_characters`` treats each code point (including whitespace) and each invalid UTF-8 byte as a word. This detects
    repetition in scripts without spaces, such as Chinese, and within a word, such as a line of dashes.

    Null texts stay null, and null or empty texts have no runs. Only ``text`` is read, so null ids and duplicate rows
    need no special handling. There is no shuffle. Texts are never truncated and use about 100 bytes of memory per word.
    """
    if min_words < 1 or min_repeats < 3:
        raise ValueError("min_words must be 1 or more, and min_repeats 3 or more")

    @arrow_udf(from_arrow_type(_RESULT_TYPE))
    def find_runs(texts: pa.Array) -> pa.Array:
        results = [
            row
            for _, chunk in iter_text_slices(texts)
            for row in _find_periodic_runs(chunk, min_words, min_repeats, by_characters)
        ]
        return pa.array(results, _RESULT_TYPE)

    runs_df = with_column_evaluated_once(
        alias_input_columns(docs, text=col("text").cast("binary")),
        "found",
        find_runs("text"),
    )
    return restore_input_columns(
        runs_df,
        docs,
        text=remove_spans("text", col("found.spans")),
        runs="found.runs",
        spans="found.spans",
    )


def _find_periodic_runs(
    texts: list[bytes], min_words: int, min_repeats: int, by_characters: bool
) -> Iterator[tuple[list[Run], list[tuple[int, int]]]]:
    words = _split_characters(texts) if by_characters else split_words(texts)
    doc_offsets = np.searchsorted(words.starts, words.text_starts).tolist()
    min_overlap = min(
        max(min_words, min_repeats * period) - period
        for period in range(1, min_words + 1)
    )
    seeds_by_doc = defaultdict(list)
    for positions, lags in _find_seeds(words, min_overlap):
        for doc_index, position, lag in zip(
            words.owners[positions].tolist(), positions.tolist(), lags.tolist()
        ):
            seeds_by_doc[doc_index].append((position - doc_offsets[doc_index], lag))
    for doc_index, text in enumerate(texts):
        if doc_index not in seeds_by_doc:
            yield [], []
            continue
        # Seeds are hash matches, but extension compares exact tokens. Character hashes are collision-free.
        doc_slice = slice(doc_offsets[doc_index], doc_offsets[doc_index + 1])
        token_ids = (
            words.hashes[doc_slice]
            if by_characters
            else pa.array(text.split()).dictionary_encode().indices.to_numpy()
        )
        runs = [
            run
            for run in _extend_seeds(token_ids, seeds_by_doc[doc_index])
            if run[1] >= max(min_words, min_repeats * run[2])
        ]
        word_ends = words.ends[doc_slice] - words.text_starts[doc_index]
        yield sorted(runs, key=lambda run: (run[0], run[2])), _repeated_byte_spans(
            runs, word_ends
        )


def _split_characters(texts: list[bytes]) -> Words:
    decoded = [text.decode(errors="surrogateescape") for text in texts]
    code_points = np.frombuffer(
        "".join(decoded).encode("utf-32-le", "surrogatepass"), "<u4"
    )
    # surrogateescape maps each invalid byte to a code point from U+DC80 to U+DCFF.
    byte_lengths = np.where(
        code_points >> 8 == 0xDC,
        1,
        np.searchsorted(_UTF8_LENGTH_THRESHOLDS, code_points, "right"),
    )
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_starts = np.cumsum([0, *map(len, texts)])
    doc_indices = np.repeat(np.arange(len(texts)), list(map(len, decoded)))
    ends = np.cumsum(byte_lengths)
    return Words(
        data,
        text_starts,
        doc_indices,
        ends - byte_lengths,
        ends,
        mix64(code_points.astype(np.uint64)),
    )


def _find_seeds(
    words: Words, ngram_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each range of periods, yield the sorted positions of n-grams recurring at such a lag, and their lags."""
    doc_indices, previous_size = words.owners, 0
    ngram_hashes = rolling_hashes(
        words.hashes + doc_indices.astype(np.uint64), ngram_size
    )
    positions = np.flatnonzero(
        doc_indices[: ngram_hashes.size] == doc_indices[ngram_size - 1 :]
    )
    while positions.size:
        hash_order = positions[np.argsort(ngram_hashes[positions], kind="stable")]
        repeat_indices = np.flatnonzero(np.diff(ngram_hashes[hash_order]) == 0)
        lags = np.zeros(doc_indices.size, np.int64)
        lags[hash_order[repeat_indices]] = (
            hash_order[repeat_indices + 1] - hash_order[repeat_indices]
        )
        # Consecutive seeds on a diagonal belong to the same run, so keep only the first.
        seeds = np.flatnonzero(
            (previous_size < lags)
            & (lags <= ngram_size)
            & (np.diff(lags, prepend=0) != 0)
        )
        yield seeds, lags[seeds]

        # An n-gram of twice the size can only recur if both its halves do.
        is_repeated = lags > 0
        is_repeated[hash_order[repeat_indices + 1]] = True
        positions = np.flatnonzero(
            is_repeated[:-ngram_size]
            & is_repeated[ngram_size:]
            & (doc_indices[:-ngram_size] == doc_indices[ngram_size:])
        )
        ngram_hashes[positions] = mix64(
            mix64(ngram_hashes[positions]) + ngram_hashes[positions + ngram_size]
        )
        previous_size = ngram_size
        ngram_size = 2 * ngram_size


def _extend_seeds(token_ids: np.ndarray, seeds: list[tuple[int, int]]) -> Iterator[Run]:
    """Extend each seed to the maximal run whose period is the seed's lag, yielding each run once."""
    covered_until: dict[int, int] = {}
    for position, lag in seeds:
        if position < covered_until.get(lag, 0):
            continue
        start = position - _common_prefix_length(
            token_ids[:position][::-1], token_ids[lag : position + lag][::-1]
        )
        covered_until[lag] = position + _common_prefix_length(
            token_ids[position:-lag], token_ids[position + lag :]
        )
        yield start, covered_until[lag] + lag - start, lag


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the common prefix length of two equal-sized arrays, in time proportional to that length."""
    offset, chunk_size = 0, 64
    while offset < left.size:
        mismatches = (
            left[offset : offset + chunk_size] != right[offset : offset + chunk_size]
        )
        if mismatches.any():
            return offset + int(mismatches.argmax())
        offset = offset + chunk_size
        chunk_size = 2 * chunk_size
    return left.size


def _repeated_byte_spans(
    runs: list[Run], word_ends: np.ndarray
) -> list[tuple[int, int]]:
    drop_mask = np.zeros(word_ends.size + 1, bool)
    for start, length, period in runs:
        drop_mask[start + period : start + length] = True
    boundaries = word_ends[np.flatnonzero(np.diff(drop_mask))].tolist()
    return list(zip(boundaries[0::2], boundaries[1::2]))
