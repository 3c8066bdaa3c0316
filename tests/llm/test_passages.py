import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    replace_word,
)
from tests.llm.plain import find_repeated_words
from tests.support.compare import collect_as_dicts
from tripstats.llm import passages
from tripstats.llm.compact_windows import find_compact_windows
from tripstats.llm.jobs import deduplicated_passages
from tripstats.llm.passages import remove_repeated_passages


def runs(text, length):
    words = text.encode().split()
    return [
        b" ".join(words[start : start + length])
        for start in range(len(words) - length + 1)
    ]


def assert_passages_deduplicated(originals, rows):
    """Assert that no 50-word passage remains in two documents and each removed span has 50 words similar to its source."""
    doc_id_by_passage = {}
    for row in rows:
        text_bytes = originals[row["doc_id"]].encode()
        boundaries = [
            0,
            *(
                offset
                for span in row["spans"]
                for offset in (span["start"], span["end"])
            ),
            len(text_bytes),
        ]
        retained_parts = [
            text_bytes[start:end].decode()
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        assert row["text"] == "".join(retained_parts)
        assert all(
            doc_id_by_passage.setdefault(passage, row["doc_id"]) == row["doc_id"]
            for part in retained_parts
            for passage in runs(part, 50)
        )
        for span in row["spans"]:
            removed_text = text_bytes[span["start"] : span["end"]].decode()
            assert (
                span["source_id"] < row["doc_id"]
                and span["similarity"] >= 0.8
                and len(removed_text.split()) >= 50
            )
            source_shingles = set(runs(originals[span["source_id"]], 5))
            assert (
                np.convolve(
                    [shingle in source_shingles for shingle in runs(removed_text, 5)],
                    np.ones(46),
                    "valid",
                ).max()
                >= 41
            )


def replace_words(text, positions, prefix):
    return " ".join(
        f"{prefix}{position}" if position in positions else word
        for position, word in enumerate(text.split())
    )


def find_missed_near_duplicates(texts, rows):
    """Find, by brute force, words left in 50-word passages similar to an earlier one that contains their first and last shingles."""
    earlier_passages, expected_count, missed = [], 0, []
    for row in sorted(rows, key=lambda row: row["doc_id"]):
        text = texts[row["doc_id"]]
        shingles, duplicate_positions = runs(text, 5), set()
        doc_passages = [
            set(shingles[start : start + 46]) for start in range(len(shingles) - 45)
        ]
        for start, current in enumerate(doc_passages):
            boundary_shingles = {shingles[start], shingles[start + 45]}
            if any(
                boundary_shingles <= earlier
                and len(current & earlier) / len(current | earlier) >= 0.8
                for earlier in earlier_passages
            ):
                duplicate_positions.update(range(start, start + 50))
        expected_count += len(duplicate_positions)
        for span in row["spans"]:
            duplicate_positions -= set(
                range(
                    *(
                        len(text.encode()[: span[bound]].split())
                        for bound in ("start", "end")
                    )
                )
            )
        missed += [
            (row["doc_id"], position) for position in sorted(duplicate_positions)
        ]
        earlier_passages += doc_passages
    assert expected_count
    return missed


def compute_near_duplicate_recall(texts, rows):
    """Return recall over words in near duplicates but not exact ones. Assert that at most 0.1% of removals are false positives."""
    exact_duplicates, near_duplicates = find_repeated_words(texts)
    removed = {
        (row["doc_id"], position)
        for row in rows
        for span in row["spans"]
        for position in range(
            *(
                len(texts[row["doc_id"]].encode()[: span[bound]].split())
                for bound in ("start", "end")
            )
        )
    }
    assert len(removed - near_duplicates) <= len(removed) / 1000
    return len(removed & near_duplicates - exact_duplicates) / len(
        near_duplicates - exact_duplicates
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 6), max_size=30), st.integers(1, 8))
def test_compact_windows_cover_each_eligible_span_once_with_its_min_hash(values, width):
    hashes = np.array(values, np.uint64) << np.uint64(32)
    windows = list(
        zip(
            *find_compact_windows(hashes, np.array([0]), np.array([len(values)]), width)
        )
    )
    for start in range(len(values)):
        for end in range(start + width, len(values) + 1):
            min_hashes = [
                values[centre]
                for left, centre, right in windows
                if left <= start <= centre < end <= right
            ]
            assert min_hashes == [min(values[start:end])]


def test_deduplicates_long_passages_in_sample(spark, sample_dir):
    originals = {
        doc["doc_id"]: doc["text"] for doc in read_sample_rows(sample_dir, "documents")
    }
    rows = collect_as_dicts(deduplicated_passages(spark, sample_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(originals)
    assert_passages_deduplicated(originals, rows)
    assert compute_near_duplicate_recall(originals, rows) >= 0.9


def test_large_near_duplicate_cluster_is_compared_across_blocks(documents, monkeypatch):
    monkeypatch.setattr("tripstats.llm.passages._TILE_WINDOWS", 70)
    rng = random.Random(10)
    texts = {0: generate_text(600, 110)}
    for doc_id in range(1, 200):
        words = texts[rng.choice([0, rng.randrange(doc_id)])].split()
        for _ in range(3):
            position = rng.randrange(len(words))
            words[position : position + rng.choice([0, 1, 1, 3])] = [
                f"new{doc_id}"
            ] * rng.randint(0, 1)
        texts[doc_id] = " ".join(words)
    rows = collect_as_dicts(remove_repeated_passages(documents(list(texts.items()))))
    assert_passages_deduplicated(texts, rows)
    assert compute_near_duplicate_recall(texts, rows) >= 0.9


def test_boilerplate_line_is_not_compared_across_blocks(documents, monkeypatch):
    monkeypatch.setattr(passages, "_TILE_WINDOWS", 20)
    boilerplate = generate_text(700, 38)
    texts = [
        f"{generate_text(701 + n, 30)} in{n} {boilerplate} out{n} {generate_text(1701 + n, 30)}"
        for n in range(300)
    ]
    texts.append(f"last {boilerplate} {' '.join(texts[7].split()[70:82])} end")
    original_compare = passages._compared
    max_bucket_sizes = []

    def count_and_compare(candidates_df, settings):
        max_bucket_sizes.append(
            candidates_df.groupBy("signature").count().agg({"count": "max"}).first()[0]
        )
        return original_compare(candidates_df, settings)

    monkeypatch.setattr(passages, "_compared", count_and_compare)
    rows = sorted(remove_repeated_passages(documents(list(enumerate(texts)))).collect())
    assert [row.text for row in rows] == [*texts[:-1], "last  end"]
    assert max_bucket_sizes[0] <= 20 and max_bucket_sizes[1] is None


def test_preserves_caller_session_and_config(spark, documents):
    original_conf = spark.conf.getAll
    deduplicated_df = remove_repeated_passages(
        documents([(1, "a b c"), (2, "x b c")]), min_words=2, shingle_words=1
    )
    assert [row.text for row in sorted(deduplicated_df.collect())] == ["a b c", "x "]
    assert deduplicated_df.sparkSession is spark and spark.conf.getAll == original_conf


def test_removes_known_duplicates_and_handles_edge_cases(documents):
    exact = generate_text(1, 50)
    short = generate_text(2, 49)
    near = generate_text(3, 120)
    long = generate_text(4, 60_000)
    repetitive = "la " * 5000
    cases = [
        (1, f"{long} {exact} a {short} b {near}", None),
        (2, f"é {exact.replace(' ', chr(10))} ü", "é  ü"),
        (2, f"é {exact.replace(' ', chr(10))} ü", "é  ü"),
        (2, "the same id with another text", None),
        (3, f"c {short} d", None),
        (4, f"e {replace_word(near, 60)} f", "e  f"),
        (5, long, ""),
        (6, f"{generate_text(5, 60)} twice {generate_text(5, 60)}", None),
        (7, repetitive, None),
        (8, f"g {repetitive}h", "g  h"),
        (None, exact, None),
        (9, None, None),
        (10, "", None),
    ]
    rows = collect_as_dicts(
        remove_repeated_passages(
            with_conflicting_columns(documents([case[:2] for case in cases]))
        )
    )
    expected = [
        (doc_id, text if deduplicated is None else deduplicated)
        for doc_id, text, deduplicated in cases
    ]
    assert sorted(((row["doc_id"], row["text"]) for row in rows), key=repr) == sorted(
        expected, key=repr
    )
    (span,) = next(row["spans"] for row in rows if row["doc_id"] == 4)
    assert (span["source_id"], span["similarity"]) == (1, 111 / 121)
    assert_conflicting_columns_preserved(rows)


def test_detects_duplicate_fully_covered_by_earlier_fragments(documents):
    words = generate_text(6, 70).split()
    texts = [
        *(
            f"{generate_text(100 + n, 50)} {' '.join(words[n : n + 12])} {generate_text(200 + n, 50)}"
            for n in range(0, 66, 4)
        )
    ]
    texts += [f"{n} {' '.join(words)} {n}" for n in range(3)]
    rows = sorted(remove_repeated_passages(documents(list(enumerate(texts)))).collect())
    assert [row.text for row in rows] == [*texts[:-2], "1  1", "2  2"]


def test_removes_every_occurrence_of_frequent_passage_from_later_document(documents):
    passage = generate_text(7, 60)
    texts = [
        " ".join(
            f"{key} {generate_text(f'{key} {n}', 120)} {key} {passage}"
            for n in range(3000)
        )
        for key in "ab"
    ]
    first, second = sorted(
        remove_repeated_passages(documents(list(enumerate(texts)))).collect()
    )
    assert (first.text, second.text, len(second.spans)) == (
        texts[0],
        texts[1].replace(passage, ""),
        3000,
    )


def test_deduplicates_texts_built_from_shared_sentences(documents):
    rng = random.Random(8)
    sentences = [generate_text(300 + n, rng.randint(6, 30)) for n in range(8)]
    texts = dict(
        enumerate(
            " ".join(rng.choices(sentences, k=rng.randint(1, 12))) for _ in range(300)
        )
    )
    assert_passages_deduplicated(
        texts,
        collect_as_dicts(remove_repeated_passages(documents(list(texts.items())))),
    )


def test_removes_similar_passages_when_document_similarity_is_below_threshold(
    documents,
):
    rng, texts = random.Random(9), {}
    for n, positions in enumerate(
        [range(15, 400, 30), *(rng.sample(range(400), 12) for _ in range(8))]
    ):
        texts[2 * n] = generate_text(400 + n, 400)
        texts[2 * n + 1] = replace_words(texts[2 * n], positions, "x")
    rows = collect_as_dicts(remove_repeated_passages(documents(list(texts.items()))))
    assert find_missed_near_duplicates(texts, rows) == []
    assert_passages_deduplicated(texts, rows)


@pytest.mark.parametrize("tile_windows", [None, 1])
def test_detects_near_duplicate_when_first_occurrence_is_an_older_revision(
    documents, monkeypatch, tile_windows
):
    if tile_windows:
        monkeypatch.setattr("tripstats.llm.passages._TILE_WINDOWS", tile_windows)
    texts = {}
    for n in range(0, 60, 3):
        texts[n] = generate_text(500 + n, 80)
        texts[n + 1] = replace_words(texts[n], (20, 58), f"b{n}x")
        texts[n + 2] = replace_words(texts[n + 1], (40,), f"c{n}x")
    rows = collect_as_dicts(remove_repeated_passages(documents(list(texts.items()))))
    assert find_missed_near_duplicates(texts, rows) == []
    assert_passages_deduplicated(texts, rows)


def test_empty_input_returns_no_rows(documents):
    assert remove_repeated_passages(documents([])).collect() == []
