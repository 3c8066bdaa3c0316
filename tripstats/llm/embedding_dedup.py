"""Near-duplicate detection by cosine similarity, using an inverted multi-index (Babenko and Lempitsky 2012).

Each half of a unit vector has its own codebook, and a pair of codewords defines a cell. A vector is a member of its
nearest cell. It probes other cells in order of distance, up to a margin calibrated for the target recall, and is
compared exactly with their members. Probes only go from lower to higher cell ids, so each pair is counted once.

Small cells need many probes, and every probe across machines replicates the vector, so the index has two levels. The
shuffle partitions by coarse cells sized to half a task, and each task re-indexes its own vectors into small cells.

A dense cluster of near duplicates would produce a quadratic number of pairs in one cell. Vectors within half the
threshold angle of the cluster's centroid form a clique (its core), so their links are counted without comparing them.
Large cores are removed from a cell one at a time, and the remaining vectors are compared.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode_outer,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sqrt,
    when,
    xxhash64,
    zeroifnull,
)

from tripstats.llm.arrays import union_sets, mix64
from tripstats.llm.components import label_groups
from tripstats.llm.forests import reduce_to_spanning_forests
from tripstats.operators.columns import FINGERPRINT_COLUMNS, with_fingerprint
from tripstats.operators.joins import join_lookup
from tripstats.storage.workspace import Scratch, materialize

# Maximum total number of vector components across a tile's members.
_TILE_COMPONENTS = 2**21
_SMALL_CELL_SIZE = 256
_MIN_CODEWORDS = 3
_SAMPLE_PER_CODEWORD = 8
_LLOYD_ITERATIONS = 10
_CALIBRATION_PAIRS = 4096
_BATCH_ROWS = 1024
# Ratio of probes to members in a tile.
_PROBES_PER_MEMBER = 4
_CLUSTER_SAMPLE_SIZE = 128
# Minimum ratio of core size to remaining members to search a cell for another cluster, so every pass shrinks the cell.
_MIN_CORE_FRACTION = 1 / 8
# Safety margin on angle bounds, in radians, to absorb rounding error.
_ANGLE_EPSILON = 1e-6
_CELL_KEYS = ["label", "length", "cell"]


class MultiIndex(NamedTuple):
    """Two codebooks and the margin by which a probed cell's squared distance may exceed the nearest cell's."""

    left: np.ndarray
    right: np.ndarray
    margin: float


class _SearchCriteria(NamedTuple):
    """The minimum cosine similarity for a link, and the recall each index must achieve for pairs at that threshold."""

    threshold: float
    recall: float


def group_similar_embeddings(
    vectors: DataFrame,
    threshold: float = 0.93,
    within: str | None = "label",
    target_recall: float = 0.98,
    sample_size: int = 16_384,
    tile_size: int = 16_384,
) -> DataFrame:
    """Group rows by ``embedding`` similarity, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold`` and they match on the
    ``within`` column. There are no false positives. A pair exactly at the threshold is found with probability
    ``target_recall``, and closer pairs with higher probability. Each vector length has its own index, which covers all
    vectors of that length and is fitted on at most ``sample_size`` distinct ones. Its codewords, at most an eighth as
    many, are broadcast.

    A vector has no links if it is null, empty or zero, contains a null or non-finite component, or has a null in
    ``within``. Vectors of different lengths are never linked. Duplicate rows are linked to each other. A row with a
    null id can connect other rows, but never supplies a component id and is never ``kept``.

    Identical vectors are deduplicated before the search. A cell's comparisons are split into tiles of about
    ``tile_size`` members, capped at 16 MB of member vectors. Tiles return counts and a spanning forest instead of pairs.
    """
    if not (0 < threshold <= 1 and 0 < target_recall <= 1):
        raise ValueError("threshold and target_recall must be above 0 and at most 1")
    rows = vectors.select(
        "vec_id", (col(within) if within else lit(0)).alias("label"), "embedding"
    )
    with Scratch() as scratch:
        distinct = rows.filter(
            col("label").isNotNull() & _is_finite_nonzero("embedding")
        ).groupBy("label", "embedding")
        distinct = distinct.agg(
            count("*").alias("copies"), F.min("vec_id").alias("first_id")
        )
        distinct = with_fingerprint(distinct, ["label", "embedding"]).withColumn(
            "length", F.size("embedding")
        )
        nodes = materialize(distinct.withColumn("node", monotonically_increasing_id()))

        # A pair must be found at both index levels, so each level targets the square root of the recall.
        criteria = _SearchCriteria(threshold, math.sqrt(target_recall))
        members_per_tile = least(lit(tile_size), ceil(_TILE_COMPONENTS / col("length")))
        probes = _generate_cell_probes(
            nodes, _fit_indexes(nodes, criteria, members_per_tile / 2, sample_size)
        )
        matches = materialize(_search_cells(probes, criteria, members_per_tile))

        degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
        node_stats = nodes.select(
            "node", "copies", "first_id", *FINGERPRINT_COLUMNS
        ).join(degrees, "node", "left")
        groups = scratch.keep(
            label_groups(
                node_stats, reduce_to_spanning_forests(matches.select("node", "root"))
            )
        )
    keyed = with_fingerprint(rows, ["label", "embedding"])
    # Hashing skips null components, so null out the join keys of invalid vectors to avoid false matches.
    keyed = keyed.select(
        "vec_id",
        *(
            when(_is_finite_nonzero("embedding"), col(key)).alias(key)
            for key in FINGERPRINT_COLUMNS
        ),
    )
    component = coalesce("component_id", "vec_id").cast("long")
    return join_lookup(
        materialize(keyed), groups, FINGERPRINT_COLUMNS, spread_by=["vec_id"]
    ).select(
        "vec_id",
        (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links"),
        component.alias("component_id"),
        coalesce(col("vec_id") == component, lit(False)).alias("kept"),
    )


def find_nearest_cells(
    index: MultiIndex, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and cell ids for the cells within each unit vector's margin, nearest first.

    Uses multi-sequence traversal. With both codebooks sorted by distance, the frontier holds the nearest unvisited
    right codeword for each left codeword reached so far. Each step pops the smallest sum, for all vectors at once.
    """
    left, right = _compute_subspace_distances(index, points)
    left_order = left.argsort(axis=1, kind="stable")
    right_order = right.argsort(axis=1, kind="stable")
    left = np.take_along_axis(left, left_order, axis=1)
    right = np.pad(
        np.take_along_axis(right, right_order, axis=1),
        ((0, 0), (0, 1)),
        constant_values=np.inf,
    )
    frontier = left + right[:, :1]
    visited = np.zeros(left.shape, np.int64)
    max_distance = frontier[:, 0] + index.margin
    active = np.arange(len(points))
    frontier_width = 1
    rows = []
    cells = []
    while active.size:
        i = frontier[active, :frontier_width].argmin(axis=1)
        in_margin = frontier[active, i] <= max_distance[active]
        active, i = active[in_margin], i[in_margin]
        j = visited[active, i]
        rows.append(active)
        cells.append(left_order[active, i] * len(index.right) + right_order[active, j])
        visited[active, i] = j + 1
        frontier[active, i] = left[active, i] + right[active, j + 1]
        frontier_width = max(frontier_width, i.max(initial=0) + 2)
    order = np.argsort(np.concatenate(rows), kind="stable")
    return np.concatenate(rows)[order], np.concatenate(cells)[order]


def _is_finite_nonzero(vector_col: str) -> Column:
    is_finite = forall(
        vector_col, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    return is_finite & exists(vector_col, lambda value: value != 0)


def _to_unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    points = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    # Scaling by a power of two is exact and prevents overflow when extreme components are squared.
    np.ldexp(
        points, -np.frexp(np.abs(points).max(axis=1, keepdims=True))[1], out=points
    )
    return np.divide(points, np.linalg.norm(points, axis=1, keepdims=True), out=points)


def _compute_codeword_distances(
    points: np.ndarray, codewords: np.ndarray
) -> np.ndarray:
    """Return squared distances to the codewords, minus each point's squared norm."""
    return (codewords**2).sum(axis=1) - 2 * points @ codewords.T


def _compute_subspace_distances(
    index: MultiIndex, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    left_dim = index.left.shape[1]
    return _compute_codeword_distances(
        points[:, :left_dim], index.left
    ), _compute_codeword_distances(points[:, left_dim:], index.right)


def _fit_codebook(points: np.ndarray, size: int) -> np.ndarray:
    codewords = points[:size].copy()
    blocks = np.array_split(points, math.ceil(len(points) / _BATCH_ROWS))
    for _ in range(_LLOYD_ITERATIONS):
        nearest = np.concatenate(
            [
                _compute_codeword_distances(block, codewords).argmin(axis=1)
                for block in blocks
            ]
        )
        sums = np.zeros_like(codewords)
        counts = np.bincount(nearest, minlength=len(codewords))[:, None]
        np.add.at(sums, nearest, points)
        np.divide(sums, counts, out=codewords, where=counts > 0)
    return codewords


def _assign_cells(
    index: MultiIndex, subspace_distances: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    return subspace_distances[0].argmin(axis=1) * len(index.right) + subspace_distances[
        1
    ].argmin(axis=1)


def _fit_indexes(
    nodes: DataFrame, wanted: _SearchCriteria, cell_size: Column, sample_size: int
) -> dict[int, tuple]:
    """Return the fields of a ``MultiIndex`` for each vector length. Indexes are fitted in parallel, one per task."""

    def fit(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by(FINGERPRINT_COLUMNS[1])[:sample_size]
        codebook_size = min(
            sample["codewords"][0].as_py(), len(sample) // _SAMPLE_PER_CODEWORD
        )
        index = _fit_index(
            _to_unit_vectors(sample["embedding"]),
            max(codebook_size, _MIN_CODEWORDS),
            wanted,
        )
        codewords = np.hstack([index.left, index.right]).tobytes()
        return pa.table(
            {
                "length": sample["length"][:1],
                "codewords": [codewords],
                "margin": [index.margin],
            }
        )

    n_codewords = ceil(sqrt(F.max(col("count") / cell_size))).alias("codewords")
    length_stats = (
        nodes.groupBy("length", "label")
        .count()
        .groupBy("length")
        .agg(F.sum("count").alias("vectors"), n_codewords)
    )
    sample = join_lookup(nodes, length_stats, ["length"], spread_by=["node"])
    sample = sample.filter(
        pmod(FINGERPRINT_COLUMNS[0], "vectors") < sample_size
    ).groupBy("length")
    return {
        length: (
            *np.hsplit(
                np.frombuffer(codeword_bytes).reshape(-1, length), [length // 2]
            ),
            margin,
        )
        for length, codeword_bytes, margin in sample.applyInArrow(
            fit, "length int, codewords binary, margin double"
        ).collect()
    }


def _fit_index(
    sample: np.ndarray, codewords: int, wanted: _SearchCriteria
) -> MultiIndex:
    points = _drop_near_duplicates(sample, wanted.threshold)
    index = MultiIndex(
        *(
            _fit_codebook(half, codewords)
            for half in np.hsplit(points, [points.shape[1] // 2])
        ),
        0.0,
    )
    return (
        index._replace(margin=_calibrate_margin(index, points, *wanted))
        if len(index.left) > 1
        else index
    )


def _drop_near_duplicates(points: np.ndarray, threshold: float) -> np.ndarray:
    """Drop points similar to an earlier one. A dense cluster would attract many codewords and probe all their cells."""
    points_f32 = points.astype(np.float32)
    keep_masks = []
    for start in range(0, len(points), _BATCH_ROWS):
        is_similar = (
            points_f32[start : start + _BATCH_ROWS]
            @ points_f32[: start + _BATCH_ROWS].T
            >= threshold
        )
        keep_masks.append(
            ~(
                is_similar[:, :start].any(axis=1)
                | np.tril(is_similar[:, start:], -1).any(axis=1)
            )
        )
    return points[np.concatenate(keep_masks)]


def _calibrate_margin(
    index: MultiIndex, sample: np.ndarray, threshold: float, target_recall: float
) -> float:
    """Return the margin that achieves ``target_recall`` for pairs whose cosine similarity equals the threshold.

    Each synthetic pair is a sample vector and a copy rotated along the difference of two others, to mimic the data's variation.
    """
    rng = np.random.default_rng(0)
    points, origins, targets = sample[
        rng.integers(len(sample), size=(3, _CALIBRATION_PAIRS))
    ]
    direction = targets - origins + 1e-6 * rng.standard_normal(points.shape)
    direction -= (direction * points).sum(axis=1, keepdims=True) * points
    direction /= np.maximum(np.linalg.norm(direction, axis=1, keepdims=True), 1e-12)
    pair_distances = [
        _compute_subspace_distances(index, side)
        for side in (
            points,
            threshold * points + math.sqrt(1 - threshold**2) * direction,
        )
    ]
    assigned_cells = [
        _assign_cells(index, subspace_distances)
        for subspace_distances in pair_distances
    ]
    row, (i, j) = np.arange(len(points)), np.divmod(
        np.maximum(*assigned_cells), len(index.right)
    )
    required_margins = [
        left[row, i] - left.min(axis=1) + right[row, j] - right.min(axis=1)
        for left, right in pair_distances
    ]
    return (
        float(
            np.quantile(np.maximum(*required_margins), target_recall, method="higher")
        )
        + 1e-12
    )


def _generate_cell_probes(nodes: DataFrame, indexes: dict[int, tuple]) -> DataFrame:
    """Emit a row for each vector's own cell, flagged ``resident``, and for each higher cell id within its margin."""
    broadcast_indexes = nodes.sparkSession.sparkContext.broadcast(indexes)

    @arrow_udf("array<long>")
    def find_probe_cells(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        chunks = []
        for length in np.unique(lengths):
            for block in _iter_blocks(np.flatnonzero(lengths == length), _BATCH_ROWS):
                rows, cells = find_nearest_cells(
                    MultiIndex(*broadcast_indexes.value[length]),
                    _to_unit_vectors(vectors.take(block)),
                )
                should_probe = cells >= cells[np.searchsorted(rows, rows)]
                offsets = np.searchsorted(rows[should_probe], np.arange(block.size + 1))
                chunks.append(pa.ListArray.from_arrays(offsets, cells[should_probe]))
        return pa.concat_arrays(chunks).take(
            np.argsort(np.argsort(lengths, kind="stable"))
        )

    nodes = nodes.select("node", "copies", "label", "length", "embedding")
    nodes_with_cells = nodes.withColumn("cells", find_probe_cells("embedding"))
    probes = materialize(nodes_with_cells).select(
        *nodes.columns, posexplode("cells").alias("order", "cell")
    )
    return probes.withColumn("resident", col("order") == 0).drop("order")


def _search_cells(
    probes: DataFrame, wanted: _SearchCriteria, tile_size: Column
) -> DataFrame:
    """Return rows with a linked ``node``, a ``root`` in its component, and a partial count of its ``links``."""

    def build_zone(
        rows: DataFrame, name: str, is_indexed: Column, is_query: Column
    ) -> DataFrame:
        zone_columns = (
            lit(name).alias("zone"),
            is_indexed.alias("holds"),
            is_query.alias("seeks"),
        )
        return rows.select(*_CELL_KEYS, "node", "copies", "embedding", *zone_columns)

    def join_cells(rows: DataFrame, cells: DataFrame, how: str) -> DataFrame:
        return join_lookup(rows, cells, _CELL_KEYS, how, spread_by=["node"])

    is_member = col("resident")
    all_rows = lit(True)
    threshold = wanted.threshold
    # A cluster's core is a clique. Its only other links are to the surrounding boundary region (the rim).
    in_core = col("angle") < math.acos(threshold) / 2 - _ANGLE_EPSILON
    zones, cliques = [], []
    dense_cells = materialize(
        probes.filter(is_member)
        .groupBy(*_CELL_KEYS)
        .count()
        .filter(col("count") > tile_size)
    )
    while not dense_cells.isEmpty():
        dense_probes = _with_angle_to_cluster(
            join_cells(probes, dense_cells, "inner"), threshold
        )
        candidates = dense_probes.filter(col("angle") <= 1.5 * math.acos(threshold))
        zones += [
            build_zone(
                join_cells(probes, dense_cells, "left_anti"),
                "open",
                is_member,
                all_rows,
            ),
            build_zone(
                candidates.filter(is_member | ~in_core),
                f"rim to core {len(cliques)}",
                in_core,
                ~in_core,
            ),
            build_zone(
                candidates.filter(is_member != in_core),
                f"core to rim {len(cliques)}",
                ~in_core,
                in_core,
            ),
        ]
        cliques.append(_compute_clique_links(dense_probes.filter(in_core)))
        probes = dense_probes.filter(~in_core).drop("angle")
        dense_cells = _find_remaining_dense_cells(dense_probes, in_core, tile_size)
    zones.append(build_zone(probes, "open", is_member, all_rows))
    return reduce(
        DataFrame.union,
        cliques,
        _compare(reduce(DataFrame.union, zones), wanted, tile_size),
    )


def _find_remaining_dense_cells(
    dense_probes: DataFrame, in_core: Column, tile_size: Column
) -> DataFrame:
    """Return the cells worth searching for another cluster, with the ``count`` of members outside the last core."""
    cells = dense_probes.filter("resident").groupBy(*_CELL_KEYS)
    cells = cells.agg(
        count_if(in_core).alias("in_core"), count_if(~in_core).alias("count")
    )
    has_large_core = col("in_core") > greatest(
        tile_size, col("count") * _MIN_CORE_FRACTION
    )
    return materialize(
        cells.filter(has_large_core & (col("count") > tile_size)).drop("in_core")
    )


def _with_angle_to_cluster(probes: DataFrame, threshold: float) -> DataFrame:
    """Add the ``angle`` to the centroid of the cell's largest cluster, estimated by sampling its ``count`` members."""

    def find_centroid(sample: pa.Table) -> pa.Table:
        points = _to_unit_vectors(sample["embedding"])
        is_similar = points @ points.T >= threshold - _ANGLE_EPSILON
        centroid = points[is_similar[is_similar.sum(axis=1).argmax()]].sum(axis=0)
        return sample.select(_CELL_KEYS)[:1].append_column(
            "centre", pa.array([centroid])
        )

    @arrow_udf("double")
    def compute_angle(vectors: pa.Array, centroids: pa.Array) -> pa.Array:
        return pa.array(
            np.arccos(
                np.clip(
                    (_to_unit_vectors(vectors) * _to_unit_vectors(centroids)).sum(
                        axis=1
                    ),
                    -1,
                    1,
                )
            )
        )

    probes = materialize(probes)
    sample = probes.filter(
        col("resident")
        & (pmod(F.hash("embedding"), col("count")) < _CLUSTER_SAMPLE_SIZE)
    )
    centroid_schema = probes.select(
        *_CELL_KEYS, lit(None).cast("array<double>").alias("centre")
    ).schema
    centroids = sample.groupBy(*_CELL_KEYS).applyInArrow(find_centroid, centroid_schema)
    joined = join_lookup(probes, materialize(centroids), _CELL_KEYS, spread_by=["node"])
    return materialize(
        joined.withColumn("angle", compute_angle("embedding", "centre")).drop(
            "centre", "count"
        )
    )


def _compute_clique_links(cores: DataFrame) -> DataFrame:
    """Count each core's links without comparisons: cell members link to the whole core, other probes only to members."""
    is_member = col("resident")
    totals = cores.groupBy(*_CELL_KEYS).agg(
        F.min(when(is_member, col("node"))).alias("root"),
        F.sum(when(is_member, col("copies"))).alias("residents"),
        F.sum("copies").alias("everyone"),
    )
    core_nodes = cores.select(*_CELL_KEYS, "node", "copies", "resident")
    link_count = when(is_member, col("everyone") - col("copies")).otherwise(
        col("residents")
    )
    return join_lookup(
        core_nodes, totals.dropna(subset="root"), _CELL_KEYS, "inner"
    ).select("node", "root", link_count)


def _compare(rows: DataFrame, wanted: _SearchCriteria, tile_size: Column) -> DataFrame:
    """Compare query vectors (``seeks``) with indexed vectors (``holds``) in the same cell and zone.

    A large zone is split into a grid of tiles. Indexed vectors are replicated along one grid row (``held``) and query
    vectors down one grid column (``asks``).
    """
    zone_keys = [*_CELL_KEYS, "zone"]
    is_indexed = col("holds")
    is_query = col("seeks")
    grids = rows.groupBy(*zone_keys).agg(
        ceil(count_if(is_indexed) / tile_size).alias("height"),
        ceil(count_if(is_query) / (tile_size * _PROBES_PER_MEMBER)).alias("width"),
    )
    rows = join_lookup(
        rows,
        materialize(grids.filter("height > 1 OR width > 1")),
        zone_keys,
        spread_by=["node"],
    )
    height = coalesce("height", lit(1))
    width = coalesce("width", lit(1))
    row = pmod(xxhash64("node"), height)
    column = pmod(F.hash("node"), width)
    column_tiles = when(
        is_query, sequence(column, column + (height - 1) * width, width)
    ).otherwise(array())
    row_tiles = when(
        is_indexed, sequence(row * width, row * width + width - 1)
    ).otherwise(array())
    tiles = rows.filter(height * width > 0).withColumn(
        "tile", explode_outer(array_union(column_tiles, row_tiles))
    )
    is_indexed_in_tile = is_indexed & col("tile").between(
        row * width, row * width + width - 1
    )
    tiles = tiles.withColumns(
        {"held": is_indexed_in_tile, "asks": is_query & (col("tile") % width == column)}
    )
    by_tile = tiles.drop("height", "width", "seeks").groupBy(*zone_keys, "tile")
    return by_tile.applyInArrow(
        lambda tile: _verify_tile(tile, wanted), "node long, root long, links long"
    )


def _verify_tile(tile: pa.Table, wanted: _SearchCriteria) -> pa.Table:
    """Return each linked node with its component root and the number of input rows it links to within the tile."""
    nodes, copies, is_indexed = (
        tile[name].to_numpy() for name in ("node", "copies", "holds")
    )
    points = _to_unit_vectors(tile["embedding"])
    roots = np.arange(nodes.size)
    link_counts = np.zeros(nodes.size, np.int64)
    # Sort by content hash so that the tile's index and the query side of each pair are deterministic across runs.
    order = np.lexsort((nodes, mix64(mix64(points.view(np.uint64)).sum(axis=1))))
    indexed_rows, query_rows = (
        order[tile[name].to_numpy()[order]] for name in ("held", "asks")
    )
    ranks = np.argsort(order)
    for left, right in _find_similar_pairs(points, query_rows, indexed_rows, wanted):
        is_canonical = ~is_indexed[left] | (ranks[left] < ranks[right])
        left = left[is_canonical]
        right = right[is_canonical]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        union_sets(roots, left, right)
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _find_similar_pairs(
    points: np.ndarray,
    query_rows: np.ndarray,
    held: np.ndarray,
    wanted: _SearchCriteria,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index the ``held`` rows into small cells and yield batches of similar (query row, indexed row) pairs."""
    if not (query_rows.size and held.size):
        return
    index = _fit_index(
        points[held[:_BATCH_ROWS]],
        math.ceil(math.sqrt(held.size / _SMALL_CELL_SIZE)),
        wanted,
    )
    assigned_cells = _assign_cells(
        index, _compute_subspace_distances(index, points[held])
    )
    members_by_cell = {
        cell: held[assigned_cells == cell] for cell in np.unique(assigned_cells)
    }
    for query_batch in _iter_blocks(query_rows, 16 * _BATCH_ROWS):
        rows, cells = find_nearest_cells(index, points[query_batch])
        for cell, members in members_by_cell.items():
            for probes in _iter_blocks(
                query_batch[rows[cells == cell]], _TILE_COMPONENTS // members.size + 1
            ):
                left, right = np.nonzero(
                    points[probes] @ points[members].T >= wanted.threshold
                )
                yield probes[left], members[right]


def _iter_blocks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))
