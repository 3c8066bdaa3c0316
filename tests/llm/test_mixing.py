import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.compare import collect_as_dicts
from tripstats.llm.jobs import source_mix
from tripstats.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix

WEIGHTS_SCHEMA = "source string, weight double"


def reference_source_targets(sizes, weights, budget, max_repeats):
    """Compute per-source targets by capping sources and redistributing the remaining budget until none exceeds its cap."""
    capped = {}
    while True:
        uncapped_weights = {
            source: weights[source] for source in sizes if source not in capped
        }
        shares = {
            source: (budget - sum(capped.values()))
            * weight
            / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: max_repeats * sizes[source]
            for source, share in shares.items()
            if share > max_repeats * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_sample_mix_meets_targets_within_half_a_document(spark, sample_dir):
    word_counts = {
        doc["doc_id"]: len(doc["text"].encode().split())
        for doc in read_sample_rows(sample_dir, "documents")
    }
    result_df = source_mix(spark, sample_dir)
    assert result_df.dtypes[1:5] == [
        ("size", "bigint"),
        ("source_size", "bigint"),
        ("target", "double"),
        ("taken", "bigint"),
    ]
    rows = collect_as_dicts(result_df)
    assert {row["doc_id"]: row["size"] for row in rows} == word_counts
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += row["size"]
    weights = {source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted(sizes))}
    for source, target in reference_source_targets(
        sizes, weights, 1.5 * sum(word_counts.values()), 2
    ).items():
        source_rows = [row for row in rows if row["source"] == source]
        assert all(
            row["target"] == pytest.approx(target)
            and row["source_size"] == sizes[source]
            for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2 + 1
        )
        assert all(
            row["taken"] in (0, row["size"], 2 * row["size"]) for row in source_rows
        )


def test_larger_budget_selects_superset_from_skewed_source(frame):
    rng = random.Random(3)
    docs = frame(
        [(n, "hot", rng.randint(1, 4)) for n in range(20_000)],
        "doc_id long, source string, tokens int",
    )
    weights = frame([("hot", 1.0)], WEIGHTS_SCHEMA)
    small_sample = collect_as_dicts(
        plan_mix(docs, weights, 0.3, size="tokens").filter("copies > 0")
    )
    large_sample = collect_as_dicts(
        plan_mix(docs.repartition(5), weights, 0.31, size="tokens").filter("copies > 0")
    )
    assert {row["doc_id"] for row in small_sample} < {
        row["doc_id"] for row in large_sample
    }
    for sample in (small_sample, large_sample):
        assert abs(sum(row["tokens"] for row in sample) - sample[0]["target"]) <= 2.5


def test_mixing_handles_edge_case_rows_and_preserves_columns(documents, frame):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c " * 50_000, None),
        (3, None, "void"),
        (4, "d e", "unweighted"),
    ]
    docs = with_conflicting_columns(documents(rows)).withColumnRenamed("lang", "size")
    weights = frame(
        [("x", 1.0), (None, 1.0), ("void", 1.0), ("absent", 9.0)], WEIGHTS_SCHEMA
    )
    mixed = mix_sources(docs, weights, budget_share=5, max_repeats=2)
    assert mixed.dtypes == docs.dtypes
    mixed = collect_as_dicts(mixed)
    assert Counter(row["doc_id"] for row in mixed) == {1: 4, None: 2}
    assert_conflicting_columns_preserved(mixed)


def test_weights_cycle_over_sources_by_code_point_with_null_last(documents):
    docs = documents([(1, "a", source) for source in ("b", None, "É", "Z", "", "b")])
    assert dict(assign_cyclic_weights(docs, [3, 1, 2]).collect()) == {
        "": 3,
        "Z": 1,
        "b": 2,
        "É": 3,
        None: 1,
    }
