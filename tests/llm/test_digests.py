import base64
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import generate_text, with_conflicting_columns
from tripstats.llm import digests
from tripstats.llm.arrays import mix64

TEXT = generate_text(1, 3000)
OTHER = generate_text(2, 3000)
LONG = generate_text(3, 100_000)


@pytest.fixture(scope="module")
def precedence(documents):
    return digests.fit_precedence(
        with_conflicting_columns(
            documents([(1, TEXT), (1, TEXT), (None, LONG), (2, None), (3, "")])
        )
    )


def test_entropy_classes_match_shannon_entropy():
    data = (
        generate_text(4, 200) + "=" * 100 + "".join(map(chr, range(33, 127)))
    ).encode()
    for start, entropy_class in enumerate(digests.compute_entropy_classes(data)):
        entropy = -sum(
            count / 64 * math.log2(count / 64)
            for count in Counter(data[start : start + 64]).values()
        )
        assert -0.001 <= 1000 * entropy / 6 - entropy_class <= 1.001


def test_selects_features_by_popularity_score_across_slice_boundaries(monkeypatch):
    monkeypatch.setattr(digests, "SLICE_BYTES", 256)
    ranks = np.random.default_rng(0).integers(40, size=3000)
    popularity = Counter(
        start + ranks[start : start + 64].argmin() for start in range(len(ranks) - 63)
    )
    assert list(digests._select_features(ranks)) == sorted(
        pos for pos, count in popularity.items() if count >= 16
    )


def test_precedence_ranks_rare_classes_first_and_low_entropy_classes_last(precedence):
    counts = sum(
        np.bincount(digests.compute_entropy_classes(text.encode()), minlength=1001)
        for text in (TEXT, TEXT, LONG)
    )
    order = np.argsort(precedence)
    assert (
        list(order[-100:]) == list(range(100))
        and (np.diff(counts[order[:-100]]) >= 0).all()
    )


def test_digest_is_independent_of_other_texts_in_batch(precedence):
    rng = random.Random(5)
    texts = [
        LONG.encode(),
        b"",
        b"a" * 500,
        *(generate_text(seed, rng.randrange(60)).encode() for seed in range(50)),
    ]
    chains = digests._build_bloom_filter_chains(texts, precedence)
    assert all(chains) and chains == [
        digests._build_bloom_filter_chains([text], precedence)[0] for text in texts
    ]


def reference_bloom_filters(text, precedence):
    """Return the set bit positions of each Bloom filter, computed one window at a time."""
    data = text.encode().ljust(64, b"\xff")
    padding = [math.inf] * 63
    ranks = [
        *padding,
        *precedence[digests.compute_entropy_classes(data)].tolist(),
        *padding,
    ]
    popularity = Counter(
        min(range(start, start + 64), key=ranks.__getitem__) - 63
        for start in range(len(ranks) - 63)
    )
    features = dict.fromkeys(
        data[pos : pos + 64] for pos in sorted(popularity) if popularity[pos] >= 16
    )
    filters = [set() for _ in range(math.ceil(len(features) / 160))]
    for index, feature in enumerate(features):
        feature_hash = np.ones(1, np.uint64)
        for block in np.frombuffer(feature, "<u8"):
            feature_hash = mix64(feature_hash + block)
        filters[index // 160].update(
            int(feature_hash[0]) >> 11 * hash_index & 2047 for hash_index in range(5)
        )
    return filters


def reference_similarity(left, right):
    def estimate_overlap(bits, other_bits):
        fill_ratio = len(other_bits) / 2048
        excess = len(bits & other_bits) - len(bits) * fill_ratio
        variance = len(bits) * fill_ratio * (1 - fill_ratio) * (1 - len(bits) / 2048)
        return (
            excess / (1 - len(bits | other_bits) / 2048)
            if excess > max(4 * math.sqrt(variance), 2.5)
            else 0
        )

    def find_max_overlap(bits, chain):
        overlaps = [estimate_overlap(bits, other_bits) for other_bits in chain]
        return min(max(map(sum, zip(overlaps, [0, *overlaps]))), len(bits))

    total = sum(find_max_overlap(bits, right) for bits in left) + sum(
        find_max_overlap(bits, left) for bits in right
    )
    return total / sum(map(len, left + right))


def test_digests_and_similarity_match_reference(frame, precedence):
    other_texts = [OTHER[:3000] + TEXT[5000:], TEXT[:300] * 3, TEXT[:40], "", OTHER]
    df = frame([(TEXT, other_text) for other_text in other_texts], "a string, b string")
    df = df.select(digests.compute_digests(["a", "b"], precedence).alias("made"))
    rows = df.withColumn(
        "likeness", digests.likeness(col("made")[0], col("made")[1])
    ).collect()
    base_filters = reference_bloom_filters(TEXT, precedence)
    for row, other_text in zip(rows, other_texts, strict=True):
        other_filters = reference_bloom_filters(other_text, precedence)
        bits = np.unpackbits(np.frombuffer(base64.b64decode(row.made[1]), "u1"))
        assert [
            set(np.flatnonzero(filter_bits)) for filter_bits in bits.reshape(-1, 2048)
        ] == other_filters
        assert row.likeness == pytest.approx(
            reference_similarity(base_filters, other_filters)
        )


def test_similarity_reflects_content_overlap(frame, precedence):
    half = len(TEXT) // 2
    cases = [
        (TEXT, TEXT, 1, 1),
        (TEXT, OTHER, 0, 0.02),
        (TEXT, TEXT[:half] + OTHER[half:], 0.4, 0.6),
        (TEXT, OTHER[:4000] + TEXT, 0.75, 0.97),
        (LONG, LONG[:-60_000] + generate_text(6, 10_000), 0.85, 0.95),
        (LONG, generate_text(7, 100_000), 0, 0.02),
        (None, "", 1, 1),
        ("short", "short", 1, 1),
        ("short", "shirt", 0, 0),
        ("", LONG, 0, 0.001),
    ]
    pairs_df = frame([case[:2] for case in cases], "a string, b string")
    digests_df = pairs_df.select(
        digests.compute_digests(["a", "b"], precedence).alias("made")
    )
    a, b = col("made")[0], col("made")[1]
    scores_df = digests_df.select(
        digests.likeness(a, b),
        digests.likeness(b, a),
        digests.likeness(a, lit(None).cast("string")),
    )
    for (score, reverse_score, null_score), (_, _, low, high) in zip(
        scores_df.collect(), cases, strict=True
    ):
        assert (
            low <= score <= high
            and reverse_score == pytest.approx(score)
            and null_score is None
        )


def test_empty_corpus_ranks_all_classes_and_returns_no_rows(documents):
    precedence = digests.fit_precedence(documents([]))
    assert sorted(precedence) == list(range(1001))
    assert (
        documents([]).select(digests.compute_digests(["text"], precedence)).collect()
        == []
    )
