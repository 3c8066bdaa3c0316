import math
import os
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.compare import collect_as_dicts
from tripstats.llm.jobs import TOKENIZER_NAME, packed_pieces
from tripstats.llm.packing import (
    assemble_sequences,
    generate_min_slack_patterns,
    pack_pieces,
)
from tripstats.llm.tokens import tokenize_into_chunks

PIECES_SCHEMA = "doc_id long, start long, length long"


def get_tokenizer_path(name=TOKENIZER_NAME):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, name=TOKENIZER_NAME):
    encodings = Tokenizer.from_file(get_tokenizer_path(name)).encode_batch(
        texts, add_special_tokens=False
    )
    return [np.array([*encoding.ids, 2], "<u4") for encoding in encodings]


def get_validated_sequence_lengths(rows):
    """Return the length of each sequence, asserting that piece offsets and sequence IDs are contiguous."""
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == end_offsets[row["sequence_id"]]
        end_offsets[row["sequence_id"]] += row["length"]
    assert sorted(end_offsets) == list(range(len(end_offsets)))
    return list(end_offsets.values())


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=11))
def test_each_pattern_matches_best_subset_sum_containing_longest_piece(lengths):
    remaining = Counter(lengths)
    for pattern, repeats in generate_min_slack_patterns(Counter(lengths), 20):
        for _ in range(repeats):
            *others, longest = sorted(remaining.elements())
            sums = (
                longest + sum(subset)
                for size in range(len(others) + 1)
                for subset in combinations(others, size)
            )
            assert sum(Counter(pattern).elements()) == max(
                total for total in sums if total <= 20
            )
            assert Counter(pattern) <= remaining
            remaining -= Counter(pattern)
    assert not remaining


def assert_packed_with_minimal_padding(spark, data_dir):
    docs = read_sample_rows(data_dir, "documents")
    tokens_by_doc = dict(
        zip(
            (doc["doc_id"] for doc in docs),
            reference_token_ids([doc["text"] for doc in docs]),
        )
    )
    result_df = packed_pieces(spark, data_dir)
    assert {dtype for _, dtype in result_df.dtypes} == {"bigint"}
    rows = collect_as_dicts(result_df)
    doc_offsets = dict.fromkeys(tokens_by_doc, 0)
    for row in sorted(rows, key=lambda row: row["start"]):
        token_ids = tokens_by_doc[row["doc_id"]]
        assert (row["start"], row["doc_tokens"]) == (
            doc_offsets[row["doc_id"]],
            len(token_ids),
        )
        assert row["ids_crc32"] == zlib.crc32(
            token_ids[row["start"] :][: row["length"]].tobytes()
        )
        doc_offsets[row["doc_id"]] += row["length"]
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    lengths = get_validated_sequence_lengths(rows)
    assert max(lengths) <= 4096 and len(lengths) == math.ceil(sum(lengths) / 4096)


def test_sample_is_fully_packed_with_minimal_padding(spark, sample_dir):
    assert_packed_with_minimal_padding(spark, sample_dir)


def test_duplicates_just_over_half_capacity_are_packed_with_minimal_padding(
    spark, documents, tmp_path
):
    text = " ".join(str(number) for number in range(100, 800))
    assert len(reference_token_ids([text])[0]) == 2101
    documents(
        [*((n, text) for n in range(40)), (40, generate_text(1, 3000))]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert_packed_with_minimal_padding(spark, str(tmp_path))


@pytest.mark.parametrize(
    "max_surplus, sequences, cut", [(1.0, 60, set()), (0.1, 55, {6}), (0.0, 50, {6})]
)
def test_only_sequences_with_most_slack_are_redistributed(
    frame, max_surplus, sequences, cut
):
    pieces = [
        *((length, 100, length) for length in [10, 9, 6] * 20),
        (None, None, None),
        (0, 0, 0),
    ]
    pieces_df = with_conflicting_columns(frame(pieces, PIECES_SCHEMA))
    rows = collect_as_dicts(pack_pieces(pieces_df, 10, max_surplus))
    packed_rows = [row for row in rows if row["sequence_id"] is not None]
    lengths = get_validated_sequence_lengths(packed_rows)
    assert (len(lengths), sum(lengths), max(lengths), len(rows) - len(packed_rows)) == (
        sequences,
        500,
        10,
        2,
    )
    assert {row["doc_id"] for row in packed_rows if row["start"] > 100} == cut
    assert all(
        row["length"] == row["doc_id"] for row in packed_rows if row["offset"] == 0
    )
    assert_conflicting_columns_preserved(rows)


@pytest.mark.parametrize("length, count", [(300, 10_000), (2100, 1000)])
def test_sequences_start_with_whole_pieces_and_fill_slack_with_split_pieces(
    spark, length, count
):
    pieces_df = spark.range(count).selectExpr(
        "id AS doc_id", "0L AS start", f"{length}L AS length"
    )
    rows = pack_pieces(pieces_df, 4096, max_surplus=0).toArrow().to_pylist()
    lengths = get_validated_sequence_lengths(rows)
    assert (len(lengths), max(lengths)) == (math.ceil(length * count / 4096), 4096)
    assert all(
        row["length"] == length
        for row in rows
        if row["offset"] < 4096 // length * length
    )
    doc_offsets = Counter()
    for row in sorted(rows, key=lambda row: row["start"]):
        assert row["start"] == doc_offsets[row["doc_id"]]
        doc_offsets[row["doc_id"]] += row["length"]
    assert doc_offsets == dict.fromkeys(range(count), length)


@pytest.mark.parametrize("name", [TOKENIZER_NAME, "byte_bpe_50k.json"])
def test_edge_case_texts_round_trip_through_packed_sequences(documents, name):
    texts = [
        None,
        "",
        " \n ",
        "same text",
        "same text",
        generate_text(1, 20_000),
        "a" * 3000,
        "It's é ́x ΟΔΟΣ İ no break\x1c\x85 <|endoftext|>x 12,345 漢字 🙂\x00",
    ]
    docs = with_conflicting_columns(
        documents([(None if text is None else len(text), text) for text in texts])
    )
    packed_df = pack_pieces(
        tokenize_into_chunks(docs, get_tokenizer_path(name), 2, 512), 512
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    actual = Counter(
        (row.start, sequences[row.sequence_id][row.offset :][: row.length].tobytes())
        for row in packed_df.collect()
    )
    expected = reference_token_ids([text or "" for text in texts], name)
    assert actual == Counter(
        (i, ids[i : i + 512].tobytes())
        for ids in expected
        for i in range(0, len(ids), 512)
    )


def test_handles_null_and_empty_pieces_and_skewed_lengths(frame):
    pieces = [
        *((n, 0, 3) for n in range(900)),
        *[(1, 0, 1)] * 300,
        (None, None, 10),
        (2, 0, None),
        (3, 0, 0),
    ]
    rows = collect_as_dicts(
        pack_pieces(with_conflicting_columns(frame(pieces, PIECES_SCHEMA)), 10)
    )
    assert [row["sequence_id"] for row in rows if not row["length"]] == [None, None]
    assert (
        get_validated_sequence_lengths([row for row in rows if row["length"]])
        == [10] * 301
    )
    assert_conflicting_columns_preserved(rows)


def test_rejects_piece_longer_than_capacity(frame):
    with pytest.raises(ValueError, match="longer than 10"):
        pack_pieces(frame([(1, 0, 11)], PIECES_SCHEMA), 10)
