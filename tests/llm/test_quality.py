import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.compare import collect_as_dicts
from tripstats.llm import quality
from tripstats.llm.jobs import quality_scores

LABELS_SCHEMA = "doc_id long, quality int"


def generate_corrupted_text(seed):
    """Generate synthetic text corrupted with uppercasing and extra punctuation."""
    return "!! ".join(generate_text(seed, 60).upper().split())


@pytest.fixture(scope="module")
def model(documents, frame):
    docs = [
        *((n, generate_text(n, 60)) for n in range(40)),
        *((n, generate_corrupted_text(n)) for n in range(40, 60)),
        (60, None),
        (None, "a"),
    ]
    labels = [
        *((n, int(n < 40)) for n in range(61)),
        (0, 1),
        (1, None),
        (None, 1),
        (999, 0),
    ]
    return quality.fit_quality_model(
        documents(docs), frame(labels, LABELS_SCHEMA), max_examples=50
    )


def test_held_out_documents_are_classified_accurately(spark, sample_dir):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_as_dicts(quality_scores(spark, sample_dir))
    }
    assert len(rows_by_id) == len(read_sample_rows(sample_dir, "documents"))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in rows_by_id.items()
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows_by_id.values()
    )
    for expected_label in (0, 1):
        labelled_rows = (
            rows_by_id[label["doc_id"]]
            for label in read_sample_rows(sample_dir, "labels")
            if label["quality"] == expected_label
        )
        assert (
            np.mean(
                [
                    row["predicted"] == expected_label
                    for row in labelled_rows
                    if row["held_out"]
                ]
            )
            >= 0.9
        )


def test_held_out_labels_have_no_effect(spark, documents, frame, tmp_path):
    docs_df = documents(
        [
            (n, generate_corrupted_text(n) if n % 2 else generate_text(n, 60))
            for n in range(30)
        ]
    )
    scores = []
    for flipped in (False, True):
        labels = [
            (n, (n + 1 + (flipped and zlib.crc32(str(n).encode()) % 5 == 0)) % 2)
            for n in range(30)
        ]
        docs_df.write.parquet(f"{tmp_path}/{flipped}/documents.parquet")
        frame(labels, LABELS_SCHEMA).write.parquet(
            f"{tmp_path}/{flipped}/labels.parquet"
        )
        scores.append(sorted(quality_scores(spark, f"{tmp_path}/{flipped}").collect()))
    assert scores[0] == scores[1]


def test_knn_vote_matches_brute_force(model):
    assert len(model.labels) <= 50
    vectors = np.random.default_rng(0).standard_normal((20, model.examples.shape[1]))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for vector, score in zip(vectors, quality._knn_vote(vectors, model, 5)):
        nearest = sorted(zip(model.examples @ vector, model.labels), reverse=True)[:5]
        similarities, labels = np.array([pair for pair in nearest if pair[0] > 0]).T
        assert score == pytest.approx(
            np.average(labels, weights=similarities**4), abs=1e-8
        )


def test_knn_vote_includes_ties_with_kth_neighbour():
    examples = np.array(
        [[1.0, 0.0], [0.5, 0.75**0.5], [0.5, -(0.75**0.5)], [0.1, 0.99**0.5]]
    )
    model = quality.QualityModel(
        np.empty(0), np.empty(0), examples, np.array([0.0, 1.0, 0.0, 1.0])
    )
    assert quality._knn_vote(examples[:1], model, 2) == pytest.approx(
        [0.5**4 / (1 + 2 * 0.5**4)]
    )


def test_scores_and_filters_edge_case_rows(documents, model):
    clean_text = generate_text(100, 80)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (None, clean_text),
        (5, clean_text),
        (5, clean_text),
        (6, generate_text(7, 90_000)),
        (7, generate_corrupted_text(99)),
    ]
    docs_df = with_conflicting_columns(documents(rows)).withColumn("score", lit("old"))
    scored_rows = collect_as_dicts(quality.score_quality(docs_df, model))
    assert [row["score"] for row in scored_rows[:3]] == [0, 0, 0]
    assert scored_rows[3]["score"] == scored_rows[4]["score"] == scored_rows[5]["score"]
    assert [row["predicted"] for row in scored_rows] == [0, 0, 0, 1, 1, 1, 1, 0]
    filtered_rows = collect_as_dicts(quality.keep_good_documents(docs_df, model))
    assert [(row["doc_id"], row["score"]) for row in filtered_rows] == [
        (None, "old"),
        (5, "old"),
        (5, "old"),
        (6, "old"),
    ]
    assert_conflicting_columns_preserved(scored_rows + filtered_rows)


def test_end_of_long_text_affects_prediction(documents, model):
    text = (
        generate_text(1, 2000)
        + " "
        + " ".join(generate_corrupted_text(seed) for seed in range(200, 600))
    )
    assert quality.score_quality(documents([(1, text)]), model).first().predicted == 0


def test_non_empty_text_gets_neutral_score_without_labels(documents, frame):
    docs_df = documents([(1, "some words"), (2, "")])
    scored_df = quality.score_quality(
        docs_df, quality.fit_quality_model(docs_df, frame([], LABELS_SCHEMA))
    )
    assert [row.score for row in scored_df.collect()] == [0.5, 0]
