"""Near-duplicate detection with SimHash (Charikar 2002) and exact vantage-point tree search (Yianilos 1993).

The top of the tree is built from a small sample, and its leaves are the shards. A fingerprint is resident in one shard
and is replicated to each later shard whose boundary it is close to. Every shard builds a subtree over its resident
fingerprints. At each node, the triangle inequality prunes a branch for fingerprints too far from the node's radius.
"""

import math
from collections.abc import Iterator
from itertools import islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, lit, pmod, xxhash64

from tripstats.functions import ColumnOrName, as_column
from tripstats.llm.arrays import union_sets, concat_ranges
from tripstats.llm.components import label_groups
from tripstats.llm.frames import (
    join_per_document,
    restore_input_columns,
    alias_input_columns,
)
from tripstats.llm.forests import reduce_to_spanning_forests
from tripstats.operators.joins import join_lookup
from tripstats.storage.workspace import Scratch, materialize

_SAMPLE_PER_SHARD = 32
# Maximum depth of the top tree, which caps its sample at 16 MB. Beyond that, the shards grow instead.
_TOP_LEVELS = 16
_LEAF_SIZE = 16
_QUERY_BATCH_SIZE = 1024
_SHINGLE_BATCH_SIZE = 2**15


def simhash(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute a 64-bit fingerprint, setting each bit that is set in over half of the shingles' XXH64 hashes (seed 42).

    ASCII letters are lower-cased, and duplicate shingles count each time. A text shorter than ``shingle_words`` is one
    shingle. A null text, or one without words, gives 0. Long texts are hashed in bounded batches, never truncated.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        buffer = b"".join(
            _fingerprint(text or b"", shingle_words) for text in texts.to_pylist()
        )
        return pa.array(np.frombuffer(buffer, "<i8"))

    return compute_fingerprints(as_column(text).cast("binary"))


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = 2**17,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits; the search is exact. Texts
    without words are linked like any others. Duplicate rows are preserved. Rows with a null id can connect others but
    never label a component, so a component of only such rows has a null ``component_id``. ``shard_size`` controls task
    size and does not affect the result.
    """
    return _assign_components(docs, shingle_words, max_distance, shard_size).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = 2**17,
) -> DataFrame:
    """Keep exactly one unchanged row per ``simhash_groups`` component: the one with the smallest id, nulls last.

    Ties on id are broken by a hash of the text. If both are equal, an arbitrary row is kept.
    """
    join_keys = ["doc_id", "text_hash"]
    with Scratch() as scratch:
        grouped = _assign_components(
            docs, shingle_words, max_distance, shard_size
        ).filter(col("root").isNotNull())
        members = materialize(
            grouped.groupBy("root", "component_id", *join_keys).count()
        )
        canonical = members.filter(
            col("doc_id").eqNullSafe(col("component_id"))
        ).groupBy("root", "doc_id")
        canonical = canonical.agg(F.min("text_hash").alias("text_hash")).select(
            *join_keys, lit(True).alias("stays")
        )
        duplicates = join_per_document(members, canonical, join_keys, "left").filter(
            "stays IS NULL OR count > 1"
        )
        duplicates = scratch.keep(duplicates.select(*join_keys, "stays"))
    df = alias_input_columns(docs, doc_id="doc_id", text_hash=xxhash64("text"))
    deduplicated = join_per_document(df, duplicates, join_keys, "left_anti")
    repeated_canonical = duplicates.filter("stays")
    if not repeated_canonical.isEmpty():
        deduplicated = deduplicated.union(
            join_per_document(
                df, repeated_canonical, join_keys, "left_semi"
            ).dropDuplicates(join_keys)
        )
    return restore_input_columns(deduplicated, docs)


def hamming_links(
    fingerprints: DataFrame, max_distance: int, shard_size: int = 2**17
) -> DataFrame:
    """Return edges ``a``, ``b`` connecting a column of distinct 64-bit values within Hamming distance ``max_distance``.

    Each shard finds its pairs exactly but emits only a spanning forest, which has the same connected components.
    """
    spark = fingerprints.sparkSession
    points = fingerprints.toDF("point")
    num_points = points.count()
    num_shards = max(
        num_points / shard_size,
        min(
            2 * spark.sparkContext.defaultParallelism,
            num_points / (8 * _SAMPLE_PER_SHARD),
        ),
    )
    levels = min(_levels_for(num_shards), _TOP_LEVELS)
    sample_size = _SAMPLE_PER_SHARD << levels
    sample = (
        points.filter(
            pmod(xxhash64("point"), lit(max(num_points // sample_size, 2))) == 0
        )
        .limit(sample_size)
        .toArrow()
    )
    broadcast_tree = spark.sparkContext.broadcast(
        tuple(_build_tree(_to_uint64(sample["point"]), levels))
    )

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = _VantagePointTree(*broadcast_tree.value)
        for batch in batches:
            values = _to_uint64(batch["point"])
            primary_shards = _assign_leaves(tree, values)
            indices, shard = _find_candidate_leaves(
                tree, values, max_distance, primary_shards
            )
            columns = {
                "shard": shard,
                "point": values[indices].view(np.int64),
                "resident": shard == primary_shards[indices],
            }
            yield pa.record_batch(columns)

    def search_shard(shard: pa.Table) -> pa.Table:
        values = _to_uint64(shard["point"])
        roots = np.arange(values.size)
        for left, right in _find_close_pairs(
            values, shard["resident"].to_numpy(), max_distance
        ):
            union_sets(roots, left, right)
        non_roots = np.flatnonzero(roots != np.arange(values.size))
        return pa.table(
            {
                "a": values[non_roots].view(np.int64),
                "b": values[roots[non_roots]].view(np.int64),
            }
        )

    routed = points.mapInArrow(
        route_to_shards, "shard long, point long, resident boolean"
    )
    # The rows are tiny but expensive to process, so set the partition count explicitly instead of by data size.
    return (
        routed.repartition(1 << levels, "shard")
        .groupBy("shard")
        .applyInArrow(search_shard, "a long, b long")
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "shingle_words must be 1 or more, and max_distance must not be negative"
        )
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(
        docs.select("doc_id", xxhash64("text").alias("text_hash"), fingerprint)
    )
    with Scratch() as scratch:
        nodes = fingerprints.groupBy(col("fingerprint").alias("node"))
        nodes = materialize(
            nodes.agg(count("*").alias("copies"), F.min("doc_id").alias("first_id"))
        )
        links = reduce_to_spanning_forests(
            hamming_links(nodes.select("node"), max_distance, shard_size)
        )
        groups = scratch.keep(label_groups(nodes, links))
    grouped = join_lookup(
        fingerprints, groups, {"fingerprint": "node"}, spread_by=["doc_id", "text_hash"]
    )
    return grouped.withColumn("component_id", coalesce("component_id", "doc_id"))


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(42))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while (batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")).size:
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += batch.size
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


class _VantagePointTree(NamedTuple):
    """A complete binary tree rooted at 1. Points within node n's radius of its vantage go to 2n, others to 2n + 1."""

    levels: int
    vantages: np.ndarray
    radii: np.ndarray


def _levels_for(num_leaves: float) -> int:
    return math.ceil(math.log2(max(num_leaves, 1)))


def _to_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _build_tree(points: np.ndarray, levels: int) -> _VantagePointTree:
    """Build a tree, giving each node a random vantage point and the radius that splits its points most evenly."""
    tree = _VantagePointTree(
        levels, np.zeros(1 << levels, np.uint64), np.zeros(1 << levels, np.int16)
    )
    nodes = np.ones(points.size, np.int64)
    rng = np.random.default_rng(0)
    for level in range(levels):
        width = 1 << level
        order = rng.permutation(points.size)
        tree.vantages[nodes[order]] = points[order]
        distances = np.bitwise_count(points ^ tree.vantages[nodes])
        cumulative_counts = (
            np.bincount((nodes - width) * 65 + distances, minlength=width * 65)
            .reshape(width, 65)
            .cumsum(axis=1)
        )
        tree.radii[width : 2 * width] = np.abs(
            2 * cumulative_counts - cumulative_counts[:, -1:]
        ).argmin(axis=1)
        nodes = 2 * nodes + (distances > tree.radii[nodes])
    return tree


def _assign_leaves(tree: _VantagePointTree, points: np.ndarray) -> np.ndarray:
    nodes = np.ones(points.size, np.int64)
    for _ in range(tree.levels):
        nodes = 2 * nodes + (
            np.bitwise_count(points ^ tree.vantages[nodes]) > tree.radii[nodes]
        )
    return nodes


def _find_candidate_leaves(
    tree: _VantagePointTree, points: np.ndarray, max_distance: int, min_leaf: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (point index, leaf) pairs for leaves from ``min_leaf`` on that may have a match within ``max_distance``."""
    indices = np.arange(points.size)
    nodes = np.ones(points.size, np.int64)
    for levels_below in reversed(range(tree.levels)):
        margin = (
            np.bitwise_count(points[indices] ^ tree.vantages[nodes]) - tree.radii[nodes]
        )
        visit_inner = (margin <= max_distance) & (
            2 * nodes >= min_leaf[indices] >> levels_below
        )
        visit_outer = margin > -max_distance
        indices = np.concatenate([indices[visit_inner], indices[visit_outer]])
        nodes = np.concatenate([2 * nodes[visit_inner], 2 * nodes[visit_outer] + 1])
    return indices, nodes


def _find_close_pairs(
    points: np.ndarray, is_resident: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all pairs within ``max_distance`` where at least one point is resident in this shard."""
    resident_indices = np.flatnonzero(is_resident)
    tree = _build_tree(
        points[resident_indices], _levels_for(resident_indices.size / _LEAF_SIZE)
    )
    assigned_leaves = np.zeros(points.size, np.int64)
    assigned_leaves[resident_indices] = _assign_leaves(tree, points[resident_indices])
    resident_indices = resident_indices[np.argsort(assigned_leaves[resident_indices])]
    resident_points = points[resident_indices]
    leaf_sizes = np.bincount(
        assigned_leaves[resident_indices], minlength=2 << tree.levels
    )
    leaf_starts = np.cumsum(leaf_sizes) - leaf_sizes
    for offset in range(0, points.size, _QUERY_BATCH_SIZE):
        batch = slice(offset, offset + _QUERY_BATCH_SIZE)
        indices, leaves = _find_candidate_leaves(
            tree, points[batch], max_distance, assigned_leaves[batch]
        )
        queries = np.repeat(indices + offset, leaf_sizes[leaves])
        candidates = concat_ranges(leaf_starts[leaves], leaf_sizes[leaves])
        is_match = (
            np.bitwise_count(points[queries] ^ resident_points[candidates])
            <= max_distance
        )
        yield queries[is_match], resident_indices[candidates[is_match]]
