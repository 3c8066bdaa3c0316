"""A k-nearest-neighbours (kNN) document quality classifier based on latent semantic analysis (LSA).

The features (terms) are words, word shapes (capitals, digits, punctuation, length), shape bigrams, and distances between
repeated trigrams. They are hashed into a fixed-size count vector, weighted by TF-IDF and projected onto the leading
singular vectors of the labelled documents (Deerwester et al. 1990). Scoring takes one scan and no shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from tripstats.llm.arrays import (
    get_binary_buffers,
    mix64,
    rolling_hashes,
    split_words,
    iter_text_slices,
)
from tripstats.llm.frames import restore_input_columns, alias_input_columns
from tripstats.operators.columns import with_column_evaluated_once

_WORD_TERMS = 256
_SHAPE_TERMS = 480
_PAIR_TERMS = 256
_REPEAT_TERMS = 32
_TERMS = _WORD_TERMS + _SHAPE_TERMS + _PAIR_TERMS + _REPEAT_TERMS
# Approximate number of document-to-example cosine similarities computed per block.
_COSINES_PER_BLOCK = 2**19


class QualityModel(NamedTuple):
    """The projection from term frequencies to the latent space, and the labelled examples as unit vectors in it."""

    projection: np.ndarray
    centre: np.ndarray
    examples: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_examples: int = 8192,
    n_components: int = 48,
) -> QualityModel:
    """Fit the model on at most ``max_examples`` labelled documents, sampled by a hash of their id.

    The limit bounds the input of the single training task (4 kB per example) and the size of the collected and
    broadcast model (8 bytes per example per dimension). ``labels`` has ``doc_id`` and a label from 0 to 1. Invalid
    labels, null ids and texts without words are ignored. Multiple labels for one document are averaged.
    """
    valid_labels = labels.select(
        "doc_id", col(label_column).cast("double").alias("label")
    ).filter(col("label").between(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))
    valid_labels = valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sample_order = [xxhash64("doc_id"), "doc_id"]

    @arrow_udf("binary")
    def compute_term_frequencies(texts: pa.Array) -> pa.Array:
        rows = (
            row.tobytes()
            for _, chunk in iter_text_slices(texts)
            for row in _term_frequencies(chunk)
        )
        return pa.array(rows, pa.binary())

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_blocks = [np.empty((0, _TERMS), np.float32)]
        label_blocks = [np.empty(0)]
        for batch in batches:
            features = (
                get_binary_buffers(batch["terms"])[0]
                .view(np.float32)
                .reshape(-1, _TERMS)
            )
            feature_blocks.append(features[features.any(axis=1)])
            label_blocks.append(batch["label"].to_numpy()[features.any(axis=1)])
        for model_array in _fit(
            feature_blocks, np.concatenate(label_blocks), n_components
        ):
            yield pa.record_batch(
                {"shape": [model_array.shape], "values": [model_array.tobytes()]}
            )

    training_docs = docs.select("doc_id", "text").join(
        broadcast(valid_labels.orderBy(*sample_order).limit(max_examples)), "doc_id"
    )
    training_docs = training_docs.select(
        "doc_id",
        "label",
        compute_term_frequencies(col("text").cast("binary")).alias("terms"),
    )
    sample = (
        training_docs.orderBy(*sample_order, "terms").limit(max_examples).coalesce(1)
    )
    model_rows = sample.mapInArrow(
        fit_partition, "shape array<long>, values binary"
    ).collect()
    if not model_rows:
        return _fit([np.empty((0, _TERMS))], np.empty(0), n_components)
    return QualityModel(
        *(np.frombuffer(values).reshape(shape) for shape, values in model_rows)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, n_neighbours: int = 15, threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, the similarity-weighted mean label of the nearest examples, and a binary ``predicted`` label.

    ``predicted`` is 1 when the score is at least ``threshold``. Only ``text`` is read, without truncation. The search
    is exact: every document is compared with every example. Examples tied with the last neighbour are included, so
    identical texts get identical scores. Null texts and texts without words score 0. A text with no similar example
    gets the mean label, or 0.5 if the model has no examples.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf("double")
    def predict_scores(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    [],
                    *_score_texts(
                        texts, QualityModel(*broadcast_model.value), n_neighbours
                    ),
                ]
            )
        )

    scored_docs = with_column_evaluated_once(
        alias_input_columns(docs, text=col("text").cast("binary")),
        "score",
        predict_scores("text"),
    )
    return restore_input_columns(
        scored_docs,
        docs,
        score="score",
        predicted=(col("score") >= threshold).cast("int"),
    )


def keep_good_documents(
    docs: DataFrame, model: QualityModel, **options: object
) -> DataFrame:
    """Filter to the rows that ``score_quality`` accepts with the given options, leaving their columns unchanged."""
    return restore_input_columns(
        score_quality(alias_input_columns(docs, text="text"), model, **options).filter(
            "predicted = 1"
        ),
        docs,
    )


def _byte_classes() -> np.ndarray:
    """Map each byte to a class: lowercase or non-ASCII, uppercase, or digit. Every other byte is its own class."""
    classes = np.arange(256, dtype=np.uint64)
    for first, last in ("az", "AZ", "09"):
        classes[ord(first) : ord(last) + 1] = ord(first)
    classes[128:] = ord("a")
    return classes


def _term_frequencies(texts: list[bytes]) -> np.ndarray:
    """Return one feature vector per text, holding ``sqrt(term count / word count)`` for each hashed term."""
    words = split_words(texts)
    classes = _byte_classes()
    lengths = words.ends - words.starts
    first_class, middle_class, last_class = (
        classes[words.data[offsets]]
        for offsets in (words.starts, words.starts + lengths // 2, words.ends - 1)
    )
    coarse_shapes = first_class << np.uint64(8) | last_class
    word_shapes = (
        coarse_shapes << np.uint64(16)
        | middle_class << np.uint64(8)
        | np.minimum(lengths // 4, 5).astype(np.uint64)
    )

    trigram_hashes = rolling_hashes(words.hashes + words.owners.astype(np.uint64), 3)
    hash_order = np.argsort(trigram_hashes, kind="stable")
    repeat_indices = np.flatnonzero(np.diff(trigram_hashes[hash_order]) == 0)
    distance_buckets = np.minimum(
        np.log2(hash_order[repeat_indices + 1] - hash_order[repeat_indices]) // 2,
        _REPEAT_TERMS - 1,
    ).astype(np.uint64)
    is_same_doc = words.owners[1:] == words.owners[:-1]
    # All bigrams of two identical words map to a single term, regardless of shape.
    shape_bigrams = np.where(
        words.hashes[1:] == words.hashes[:-1],
        np.uint64(0),
        rolling_hashes(coarse_shapes, 2),
    )

    counts = []
    for doc_indices, terms, n_buckets in (
        (words.owners, words.hashes, _WORD_TERMS),
        (words.owners, mix64(word_shapes), _SHAPE_TERMS),
        (words.owners[1:][is_same_doc], shape_bigrams[is_same_doc], _PAIR_TERMS),
        (words.owners[hash_order[repeat_indices + 1]], distance_buckets, _REPEAT_TERMS),
    ):
        flat_indices = doc_indices * n_buckets + (
            terms.astype(np.uint32) % np.uint32(n_buckets)
        )
        counts.append(
            np.bincount(flat_indices, minlength=len(texts) * n_buckets).reshape(
                len(texts), n_buckets
            )
        )
    word_counts = counts[0].sum(axis=1, keepdims=True)
    return np.sqrt(np.hstack(counts) / np.maximum(word_counts, 1)).astype(np.float32)


def _fit(
    feature_blocks: list[np.ndarray], labels: np.ndarray, n_components: int
) -> QualityModel:
    n_examples = max(labels.size, 1)
    idf = 1 + np.log(
        (1 + n_examples)
        / (1 + sum(np.count_nonzero(block, axis=0) for block in feature_blocks))
    )
    mean = (
        sum(block.sum(axis=0, dtype=np.float64) for block in feature_blocks)
        / n_examples
    )
    scatter_matrix = sum(
        weighted.T @ weighted
        for weighted in ((block - mean) * idf for block in feature_blocks)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(scatter_matrix)
    projection = idf[:, None] * eigenvectors[:, eigenvalues > 1e-9][:, -n_components:]
    centre = mean @ projection
    return QualityModel(
        projection,
        centre,
        np.vstack(
            [_project_to_latent(block, projection, centre) for block in feature_blocks]
        ),
        labels,
    )


def _project_to_latent(
    features: np.ndarray, projection: np.ndarray, centre: np.ndarray
) -> np.ndarray:
    vectors = features @ projection - centre
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


def _score_texts(
    texts: pa.Array, model: QualityModel, n_neighbours: int
) -> Iterator[np.ndarray]:
    block_size = max(_COSINES_PER_BLOCK // max(len(model.labels), 1), 1)
    for _, chunk in iter_text_slices(texts):
        features = _term_frequencies(chunk)
        vectors = _project_to_latent(features, model.projection, model.centre)
        scores = [
            _knn_vote(vectors[start : start + block_size], model, n_neighbours)
            for start in range(0, len(chunk), block_size)
        ]
        yield np.where(features.any(axis=1), np.concatenate(scores), 0.0)


def _knn_vote(
    vectors: np.ndarray, model: QualityModel, n_neighbours: int
) -> np.ndarray:
    if not model.labels.size:
        return np.full(len(vectors), 0.5)
    similarities = vectors @ model.examples.T
    kth_index = -min(n_neighbours, model.labels.size)
    min_similarity = np.maximum(
        np.partition(similarities, kth_index, axis=1)[:, kth_index] - 1e-12, 1e-9
    )
    doc_indices, example_indices = np.divmod(
        np.flatnonzero(similarities >= min_similarity[:, None]), model.labels.size
    )
    # A high exponent lets a few close examples of a rare document type outweigh many distant ones.
    weights = similarities[doc_indices, example_indices] ** 4
    weight_sums = np.bincount(doc_indices, weights, len(vectors))
    weighted_label_sums = np.bincount(
        doc_indices, weights * model.labels[example_indices], len(vectors)
    )
    return np.divide(
        weighted_label_sums,
        weight_sums,
        out=np.full(len(vectors), model.labels.mean()),
        where=weight_sums > 0,
    ).round(9)
