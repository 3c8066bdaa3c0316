import random

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    read_sample_rows,
    reference_connected_components,
    with_conflicting_columns,
    replace_word,
)
from tests.support.compare import collect_as_dicts
from tripstats.llm.jobs import simhash_duplicates
from tripstats.llm.simhash import drop_near_duplicates, hamming_links, simhash_groups


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def reference_duplicate_groups(fingerprints, max_distance):
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, edges)


def test_sample_groups_match_brute_force(spark, sample_dir):
    fingerprints = {
        doc["doc_id"]: reference_simhash(doc["text"])
        for doc in read_sample_rows(sample_dir, "documents")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group_id)
        for doc_id, group_id in reference_duplicate_groups(fingerprints, 2).items()
    ]
    assert sorted(
        map(tuple, simhash_duplicates(spark, sample_dir).collect())
    ) == sorted(expected)


@pytest.mark.parametrize("reach", [2, 5])
def test_links_near_duplicates_across_shard_boundaries(frame, reach):
    rng = random.Random(reach)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(600))]
    for _ in range(1200):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, reach + 1)))
        )
    fingerprints = {value - (value >> 63 << 64): value for value in values}
    edges = hamming_links(
        frame([(key,) for key in fingerprints], "fingerprint long"),
        reach,
        shard_size=120,
    ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_duplicate_groups(fingerprints, reach)


LONG_TEXT = generate_text(1, 70_000)
EDGE_CASE_ROWS = [
    (9, None),
    (8, ""),
    (7, " \t\r\n"),
    (1, LONG_TEXT),
    (2, replace_word(LONG_TEXT, 5)),
    (None, LONG_TEXT),
    (3, "One Two"),
    (3, "One Two"),
    (4, "one\x0btwo"),
    (5, "ÉTÉ"),
    (6, "été"),
    (6, "the same id with another text"),
    (None, "only a null id has this"),
    (None, "only a null id has this"),
]


def test_assigns_expected_groups_to_edge_case_rows(documents):
    group_ids = [7, 7, 7, 1, 1, 1, 3, 3, 3, 5, 6, 6, None, None]
    expected = [
        (doc_id, reference_simhash(text), group_id)
        for (doc_id, text), group_id in zip(EDGE_CASE_ROWS, group_ids)
    ]
    actual = simhash_groups(
        with_conflicting_columns(documents(EDGE_CASE_ROWS))
    ).collect()
    assert sorted(
        (
            (doc_id, fingerprint % 2**64, group_id)
            for doc_id, fingerprint, group_id in actual
        ),
        key=repr,
    ) == sorted(expected, key=repr)


def test_deduplication_keeps_one_row_per_group(documents):
    deduplicated_rows = collect_as_dicts(
        drop_near_duplicates(with_conflicting_columns(documents(EDGE_CASE_ROWS)))
    )
    expected = [EDGE_CASE_ROWS[index] for index in (2, 3, 6, 9, 10, 11, 12)]
    assert sorted(
        ((row["doc_id"], row["text"]) for row in deduplicated_rows), key=repr
    ) == sorted(expected, key=repr)
    assert_conflicting_columns_preserved(deduplicated_rows)
