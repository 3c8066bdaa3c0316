"""Tests for collapsing periodic runs. The repetitive texts are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.llm.plain import collapse_word_runs, reference_periodic_runs
from tests.support.compare import collect_as_dicts
from tripstats.llm.jobs import collapsed_texts
from tripstats.llm.periodic_runs import collapse_periodic_runs


def generate_nested_repeats(rng):
    """Generate nested repeats from a two-word vocabulary, so short sequences also recur at lags other than the period."""
    words = rng.choices("ab", k=rng.randint(1, 3))
    while len(words) < 150:
        words = (
            rng.choices("ab", k=rng.randint(0, 2))
            + words * rng.randint(1, 6)
            + words[: rng.randint(0, len(words))]
        )
    return " ".join(words)


def generate_fibonacci_words(min_length):
    previous, current = "b", "a"
    while len(current) < min_length:
        previous, current = current, current + previous
    return " ".join(current)


def assert_equal_to_brute_force(texts, rows, **limits):
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for row in rows:
        words = texts[row["doc_id"]].encode().split()
        expected = reference_periodic_runs(words, **limits)
        assert [tuple(run.values()) for run in row["runs"]] == expected
        assert row["text"].encode().split() == collapse_word_runs(words, expected)


@pytest.mark.parametrize(
    "limits", [{}, {"min_words": 1}, {"min_words": 10, "min_repeats": 4}], ids=str
)
def test_nested_and_overlapping_runs_match_brute_force(documents, limits):
    rng = random.Random(1)
    cube_free = " ".join("ab"[position.bit_count() % 2] for position in range(4096))
    hidden_period = " ".join((["a"] * 40 + ["b"]) * 2 + ["a"] * 41 + ["b"]) + " "
    texts = [
        *(generate_nested_repeats(rng) for _ in range(200)),
        generate_fibonacci_words(1500),
        cube_free,
        hidden_period * 3,
    ]
    texts = dict(enumerate(texts))
    assert_equal_to_brute_force(
        texts,
        collect_as_dicts(collapse_periodic_runs(documents(texts.items()), **limits)),
        **limits,
    )


def test_detects_each_period_only_once_min_run_length_is_reached(documents):
    texts = {}
    for period in range(1, 70):
        for length in (max(24, 3 * period) - 1, max(24, 3 * period)):
            texts[len(texts)] = " ".join(
                [
                    "start",
                    *(f"w{position % period}" for position in range(length)),
                    "end",
                ]
            )
    rows = collect_as_dicts(collapse_periodic_runs(documents(texts.items())))
    assert all(len(row["runs"]) == row["doc_id"] % 2 for row in rows)
    assert_equal_to_brute_force(texts, rows)


def test_sample_matches_brute_force(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_sample_rows(sample_dir, "documents")
    }
    assert_equal_to_brute_force(
        texts, collect_as_dicts(collapsed_texts(spark, sample_dir))
    )


def test_handles_edge_cases_and_very_long_texts(documents):
    long_text = generate_text(1, 50_000)
    cases = [
        (1, None, None),
        (2, "", ""),
        (3, " \n ", " \n "),
        (None, "é\tfin\n" + "là  ici\r\n" * 12 + "\nend ", "é\tfin\nlà  ici\r\n\nend "),
        *[(4, "la " * 23, "la " * 23)] * 2,
        (5, "la " * 99, "la " * 99),
        (6, "la " * 500_000, "la "),
        (7, f"{long_text} {long_text} {long_text}", long_text),
    ]
    rows = collect_as_dicts(
        collapse_periodic_runs(
            with_conflicting_columns(documents([case[:2] for case in cases]))
        )
    )
    assert sorted(((row["doc_id"], row["text"]) for row in rows), key=repr) == sorted(
        (case[::2] for case in cases), key=repr
    )
    assert_conflicting_columns_preserved(rows)


def test_character_runs_match_brute_force(documents):
    rng = random.Random(2)
    texts = [generate_nested_repeats(rng).replace(" ", "") for _ in range(100)]
    texts = [
        text.translate(dict(zip(b"ab", rng.sample("x é哈🙂\0", 2)))) for text in texts
    ] + ["", generate_text(1, 200)]
    rows = (
        collapse_periodic_runs(documents(list(enumerate(texts))), by_characters=True)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.runs for row in rows] == [
        reference_periodic_runs(list(text)) for text in texts
    ]
    assert [row.text for row in rows] == [
        "".join(collapse_word_runs(list(text), row.runs))
        for text, row in zip(texts, rows)
    ]


def test_character_mode_handles_null_text_and_invalid_utf8(frame):
    binary_df = frame(
        [(1, None), (2, b"\x80\xff" + b"=" * 30 + b"\xe5"), (3, b"\xff" * 24)],
        "doc_id long, text binary",
    )
    collapsed_df = collapse_periodic_runs(
        binary_df.withColumn("text", col("text").cast("string")), by_characters=True
    )
    rows = collapsed_df.select("doc_id", col("text").cast("binary")).collect()
    assert dict(rows) == {1: None, 2: b"\x80\xff=\xe5", 3: b"\xff"}


def test_empty_input_returns_no_rows(documents):
    assert collapse_periodic_runs(documents([])).select("runs", "spans").collect() == []


def test_deeply_nested_runs_match_brute_force(documents):
    rng, texts = random.Random(0), []
    for _ in range(300):
        words = rng.choices("ab", k=rng.randint(1, 4))
        while len(words) < 150:
            repeated = words * rng.randint(1, 4) + words[: rng.randint(0, len(words))]
            words = repeated + rng.choices("abc", k=rng.randint(0, 2))
        texts.append(words)
    rows = (
        collapse_periodic_runs(documents(list(enumerate(map(" ".join, texts)))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.runs for row in rows] == [
        reference_periodic_runs(words) for words in texts
    ]
