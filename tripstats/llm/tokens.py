"""Tokenize documents into chunks of token ids that fit a training context window."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from tokenizers import Tokenizer

from tripstats.llm.arrays import to_binary_array, concat_ranges
from tripstats.llm.word_memo import WordCache

_CHARACTERS_PER_BATCH = 2**16
# If this text encodes the same whole as word by word, the tokenizer drops whitespace and never merges across it.
_PROBE_TEXT = " The cat's  hat,\tit is\n\n42 ... (été) \r\n of\x0bthe\x0cNew York. "


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_path: str, eos_id: int, chunk_size: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split the ids into chunks of ``chunk_size`` plus any remainder.

    Returns one row per chunk: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens`` and
    ``token_ids`` as little-endian unsigned 32-bit integers. A null text is treated as empty and yields only ``eos_id``.
    Duplicate rows are chunked separately. Each text is encoded in a single task, without truncation. The ``tokenizers``
    file at ``tokenizer_path`` is read on the driver and broadcast to the executors.
    """
    if chunk_size < 1:
        raise ValueError("capacity must be 1 or more")
    # Workers reuse a broadcast value across tasks, so it also caches the encoder built from it.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = _CachingEncoder(
                broadcast_state.value["definition"]
            )
        for batch in batches:
            yield _build_chunk_batch(
                batch["doc_id"],
                *broadcast_state.value["encoder"].encode(batch["text"]),
                eos_id,
                chunk_size,
            )
            pa.default_memory_pool().release_unused()

    texts = docs.select(
        "doc_id", make_valid_utf8(coalesce("text", lit(""))).alias("text")
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        tokenize_batches,
        f"doc_id {id_type}, start long, length long, doc_tokens long, token_ids binary",
    )


class _CachingEncoder:
    """A tokenizer wrapper that caches token ids per word if the tokenizer encodes words independently."""

    def __init__(self, definition: str) -> None:
        # A task has one core, so the tokenizer's own threads would only contend with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = (
            self._ids(pa.array([_PROBE_TEXT])).flatten()
            == self._ids(pa.array(_PROBE_TEXT.split())).flatten()
        )
        self.memo = WordCache(lambda words: self._ids(words.cast(pa.string())))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, and the end offset of each text."""
        if not self.by_word:
            ids = self._ids(texts)
            return ids.flatten().to_numpy(), ids.offsets.to_numpy()[1:]
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        ids = self.memo.ids_of(words.flatten())
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[words.offsets.to_numpy()[1:]],
        )

    def _ids(self, texts: pa.Array) -> pa.ListArray:
        batch_size = max(_CHARACTERS_PER_BATCH * len(texts) // max(texts.nbytes, 1), 1)
        batches = [pa.array([], pa.list_(pa.uint32()))]
        for start in range(0, len(texts), batch_size):
            encodings = self.tokenizer.encode_batch_fast(
                texts.slice(start, batch_size).to_pylist(), add_special_tokens=False
            )
            batches.append(
                pa.array([encoding.ids for encoding in encodings], batches[0].type)
            )
        return pa.concat_arrays(batches)


def _build_chunk_batch(
    doc_ids: pa.Array,
    ids: np.ndarray,
    end_offsets: np.ndarray,
    eos_id: int,
    chunk_size: int,
) -> pa.RecordBatch:
    doc_tokens = np.diff(end_offsets, prepend=0).astype(np.int64) + 1
    chunk_counts = -(-doc_tokens // chunk_size)
    doc_indices = np.repeat(np.arange(chunk_counts.size), chunk_counts)
    starts = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * chunk_size
    lengths = np.minimum(doc_tokens[doc_indices] - starts, chunk_size)
    token_ids = to_binary_array(
        np.insert(ids, end_offsets, eos_id).astype("<u4", copy=False),
        np.append(0, np.cumsum(lengths)),
    )
    columns = [
        doc_ids.take(doc_indices),
        starts,
        lengths,
        doc_tokens[doc_indices],
        token_ids,
    ]
    return pa.record_batch(
        columns, ["doc_id", "start", "length", "doc_tokens", "token_ids"]
    )
