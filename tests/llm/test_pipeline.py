from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
    replace_word,
)
from tests.support.compare import collect_as_dicts
from tripstats.llm import jobs

LABELS_SCHEMA = "doc_id long, quality int"


def test_each_stage_transforms_previous_stage_output(spark, documents, frame, tmp_path):
    # The low-quality text and the email address are synthetic.
    low_quality = [
        (n, "### ".join(generate_text(n, 80).split()), "a") for n in range(100, 130)
    ]
    high_quality = [
        (n, generate_text(n, 80), ("a", "b", None)[n % 3]) for n in range(60)
    ]
    long_text = generate_text(60, 40_000)
    edge_cases = [
        (60, long_text, "c"),
        (61, replace_word(long_text, 9), "c"),
        (62, high_quality[0][1], "a"),
        high_quality[1],
    ]
    edge_cases += [
        (63, f"{generate_text(63, 80)} nobody@example.com", "a"),
        (None, generate_text(64, 80), "a"),
        (65, None, "a"),
        (66, "", "a"),
    ]
    frame(
        [(row[0], int(row in high_quality)) for row in high_quality + low_quality],
        LABELS_SCHEMA,
    ).write.parquet(f"{tmp_path}/labels.parquet")

    docs_df = input_df = with_conflicting_columns(
        documents(high_quality + low_quality + edge_cases)
    )
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        stage_outputs.append(collect_as_dicts(docs_df))
    filtered, deduplicated, masked, mixed, packed = (
        Counter(row["doc_id"] for row in rows) for rows in stage_outputs
    )

    assert filtered == Counter([*range(64), 1, None])
    assert deduplicated == masked == Counter([*range(61), 63, None])
    assert all(
        "nobody@" not in row["text"] and row["n_chars"] == len(row["text"])
        for row in stage_outputs[2]
    )
    assert set(mixed) <= set(masked) and max(mixed.values()) == 2
    assert (
        Counter(row["doc_id"] for row in stage_outputs[4] if row["start"] == 0) == mixed
        and packed[60] > 2
    )
    assert_conflicting_columns_preserved(stage_outputs[3])


def test_downstream_stages_handle_null_and_empty_texts(spark, documents):
    docs_df = documents([(1, None), (2, ""), (3, " \n"), (4, generate_text(4, 80))])
    deduplicated, masked, mixed, packed = (
        stage(spark, docs_df, "").collect() for _, stage in corpus_pipeline.STAGES[1:]
    )
    assert sorted(row.doc_id for row in deduplicated) == [1, 4]
    assert sorted(masked) == sorted(set(mixed)) == sorted(docs_df.collect())
    assert {
        row.doc_id: row.token_ids for row in packed if row.length == 1
    } == dict.fromkeys((1, 2, 3), b"\2\0\0\0")


@pytest.mark.parametrize(
    "corpus_job",
    [
        jobs.source_mix,
        jobs.quality_scores,
        jobs.surrogate_texts,
        jobs.packed_pieces,
        jobs.simhash_duplicates,
    ],
)
def test_standalone_stage_job_returns_no_rows_for_empty_input(
    spark, documents, frame, tmp_path, corpus_job
):
    documents([]).write.parquet(f"{tmp_path}/documents.parquet")
    frame([], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_job(spark, str(tmp_path)).select("doc_id").collect() == []


def test_pipeline_handles_empty_corpus(spark, documents, frame, tmp_path):
    documents([]).write.parquet(f"{tmp_path}/documents.parquet")
    frame([], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.collect() == [] and {
        "doc_id",
        "token_ids",
        "sequence_id",
        "offset",
    } <= set(packed_df.columns)
