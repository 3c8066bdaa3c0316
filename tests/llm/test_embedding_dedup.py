import math

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from tests.llm.corpus import (
    read_sample_rows,
    reference_connected_components,
    with_conflicting_columns,
)
from tripstats.llm import embedding_dedup
from tripstats.llm.embedding_dedup import (
    MultiIndex,
    group_similar_embeddings,
    find_nearest_cells,
)
from tripstats.llm.jobs import embedding_duplicates

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(points):
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_finds_cells_within_margin_ordered_by_distance():
    rng = np.random.default_rng(0)
    index = MultiIndex(rng.normal(0, 0.3, (9, 3)), rng.normal(0, 0.3, (7, 4)), 0.6)
    points = l2_normalize(rng.standard_normal((50, 7)))
    centroids = np.array(
        [[*left, *right] for left in index.left for right in index.right]
    )
    rows, cells = find_nearest_cells(index, points)
    for row, point in enumerate(points):
        distances = ((centroids - point) ** 2).sum(axis=1)
        assert list(cells[rows == row]) == [
            cell
            for cell in distances.argsort()
            if distances[cell] <= distances.min() + 0.6
        ]


def test_pairs_near_threshold_have_high_recall_and_no_false_positives(frame):
    rng = np.random.default_rng(1)
    points = l2_normalize(rng.standard_normal((3000, 32)))
    directions = rng.standard_normal((3000, 32))
    directions = l2_normalize(
        directions - (directions * points).sum(axis=1, keepdims=True) * points
    )
    cosine = np.where(np.arange(3000) < 2000, 0.930001, 0.929999)[:, None]
    vectors = np.vstack([points, cosine * points + np.sqrt(1 - cosine**2) * directions])
    result_df = group_similar_embeddings(
        frame(
            [(n, list(vector), 0) for n, vector in enumerate(vectors)], VECTORS_SCHEMA
        ),
        sample_size=1000,
    )
    pairs = {
        (row.component_id, row.vec_id) for row in result_df.collect() if not row.kept
    }
    assert pairs <= {(n, n + 3000) for n in range(2000)}
    assert len(pairs) >= 0.95 * 2000


@pytest.mark.parametrize("spread", [0.16, 0.22], ids=["mostly core", "mostly rim"])
def test_dense_cell_link_counts_are_exact_across_tiles(frame, spread):
    rng = np.random.default_rng(2)
    cluster = rng.standard_normal(16) + spread * rng.standard_normal((300, 16))
    vectors = np.vstack([cluster, cluster[:40], rng.standard_normal((200, 16))])
    labels = rng.integers(2, size=len(vectors))
    adjacency = (
        (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    components = reference_connected_components(
        range(len(vectors)), list(zip(*np.nonzero(adjacency)))
    )
    vectors_df = frame(
        [(n, list(vector), int(labels[n])) for n, vector in enumerate(vectors)],
        VECTORS_SCHEMA,
    )
    actual = sorted(
        map(
            tuple,
            group_similar_embeddings(
                vectors_df, target_recall=1.0, tile_size=5
            ).collect(),
        )
    )
    assert actual == [
        (n, adjacency[n].sum(), component, n == component)
        for n, component in components.items()
    ]


def test_dense_cluster_with_billions_of_pairs_forms_one_component(spark):
    vector = expr(
        "transform(sequence(1, 8), place -> place + hash(id, place) / 1e11)"
    ).alias("embedding")
    cluster_df = spark.range(100_000).select(col("id").alias("vec_id"), vector)
    counts_df = (
        group_similar_embeddings(cluster_df, within=None, sample_size=64)
        .groupBy("n_links", "component_id")
        .count()
    )
    assert counts_df.collect() == [(99_999, 0, 100_000)]


def test_clusters_in_one_cell_have_exact_link_counts_without_pairwise_comparison(
    frame, monkeypatch
):
    rng = np.random.default_rng(3)
    # The first two centroids are exactly at the similarity threshold, so only some cross-cluster pairs are linked.
    centroids = np.array(
        [[1, 0, 0, 0], [0.93, math.sqrt(1 - 0.93**2), 0, 0], [0, 0, 1, 0]]
    )
    clusters = np.repeat(centroids, [150, 25, 70], axis=0) + 0.01 * rng.standard_normal(
        (245, 4)
    )
    vectors = np.vstack([clusters, rng.standard_normal((15, 4))])
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = reference_connected_components(
        range(len(vectors)), list(zip(*np.nonzero(adjacency)))
    )
    original_compare = embedding_dedup._compare
    open_row_counts = []

    def count_and_compare(df, *args):
        open_row_counts.append(df.filter("zone = 'open'").count())
        return original_compare(df, *args)

    single_cell_index = MultiIndex(np.zeros((1, 2)), np.zeros((1, 2)), 0.0)
    monkeypatch.setattr(embedding_dedup, "_fit_index", lambda *_: single_cell_index)
    monkeypatch.setattr(embedding_dedup, "_compare", count_and_compare)
    vectors_df = frame(
        [(n, list(vector), 0) for n, vector in enumerate(vectors)], VECTORS_SCHEMA
    )
    actual = sorted(
        map(tuple, group_similar_embeddings(vectors_df, tile_size=20).collect())
    )
    assert actual == [
        (n, adjacency[n].sum(), component, n == component)
        for n, component in components.items()
    ]
    assert open_row_counts[0] <= 15


def test_job_recall_against_brute_force_with_mixed_dimensions(
    spark, frame, sample_dir, tmp_path
):
    # Make three noisy copies of each sample vector, and of its first half, with pairwise similarity near the threshold.
    rng, rows, expected_counts = np.random.default_rng(4), [], []
    sample = read_sample_rows(sample_dir, "embeddings") * 3
    originals = np.array([row["embedding"] for row in sample])
    labels = np.array([row["label"] for row in sample])
    for dim in (originals.shape[1], originals.shape[1] // 2):
        points = l2_normalize(
            l2_normalize(originals[:, :dim])
            + 0.27 * l2_normalize(rng.standard_normal((len(sample), dim)))
        )
        expected_counts += list(
            ((points @ points.T >= 0.93) & (labels[:, None] == labels)).sum(axis=1) - 1
        )
        rows += [
            (n, list(point), int(label))
            for n, (point, label) in enumerate(zip(points, labels), len(rows))
        ]
    frame(rows, VECTORS_SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    actual_counts = [
        row.n_links
        for row in sorted(embedding_duplicates(spark, str(tmp_path)).collect())
    ]
    assert all(
        actual <= expected
        for actual, expected in zip(actual_counts, expected_counts, strict=True)
    )
    assert sum(actual_counts) >= 0.95 * sum(expected_counts) > len(rows) / 2


def test_handles_edge_case_and_invalid_vectors(frame):
    cases = [
        ((1, [1.0, 0.0], 0), (4, 1, True)),
        ((2, [1e200, -0.0], 0), (4, 1, False)),
        ((3, [1e-200, 1e-202], 0), (4, 1, False)),
        ((3, [1e-200, 1e-202], 0), (4, 1, False)),
        ((None, [1.0, -0.0], 0), (4, 1, False)),
        ((4, [1.0, 0.0], 1), (0, 4, True)),
        ((5, [1.0, 0.0], None), (0, 5, True)),
        ((6, [1.0, 0.0], None), (0, 6, True)),
        ((7, [0.0, 1.0], 0), (0, 7, True)),
        ((8, [1.0, 0.0, 0.0], 0), (1, 8, True)),
        ((9, [1.0, 0.1, 0.0], 0), (1, 8, False)),
        ((None, None, 0), (0, None, False)),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None, 0.0],
        [math.nan, 0.0],
        [math.inf, 0.0],
    ]
    cases += [
        ((vec_id, vector, 0), (0, vec_id, True))
        for vec_id, vector in enumerate(invalid_vectors * 2, start=20)
    ]
    result_df = group_similar_embeddings(
        with_conflicting_columns(frame([row for row, _ in cases], VECTORS_SCHEMA))
    )
    assert result_df.dtypes == [
        ("vec_id", "bigint"),
        ("n_links", "bigint"),
        ("component_id", "bigint"),
        ("kept", "boolean"),
    ]
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        ((row[0], *expected) for row, expected in cases), key=repr
    )


def test_empty_input_returns_no_rows(frame):
    assert group_similar_embeddings(frame([], VECTORS_SCHEMA)).collect() == []
