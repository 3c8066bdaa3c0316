"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, size, split

from tests.llm.corpus import TURNS_SCHEMA, read_sample_rows, with_conflicting_columns
from tests.llm.plain import reference_trie
from tests.support.compare import assert_same_rows, collect_as_dicts
from tripstats.llm.jobs import conversation_prefixes
from tripstats.llm.prefix_trie import (
    build_prefix_trie,
    with_ending_digests,
    with_last_turns,
)
from tripstats.llm.spilling_queue import SpillingQueue


def make_turn_rows(conversations):
    return [
        (conv_id, 10 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ][::-1]


def collect_trie_nodes(trie):
    return collect_as_dicts(with_ending_digests(trie).drop("turn", "size"))


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.lists(st.integers(-9, 9), max_size=9), st.integers(-9, 9))),
    st.integers(1, 5),
)
def test_queue_pops_entries_up_to_key_regardless_of_spills(steps, capacity):
    pending = []
    with SpillingQueue(capacity) as queue:
        for keys, max_key in steps:
            for entry in ((key, len(pending)) for key in keys):
                queue.push(entry)
                pending.append(entry)
            assert sorted(queue.pop_through((max_key,))) == sorted(
                entry for entry in pending if entry[0] <= max_key
            )
            pending = [entry for entry in pending if entry[0] > max_key]


def test_queue_reads_long_spilled_runs_in_blocks():
    entries = [(n * 7919 % 5000, -(2**62) + n) for n in range(5000)]
    with SpillingQueue(1500) as queue:
        for entry in entries:
            queue.push(entry)
        assert [
            entry for key in range(5000) for entry in queue.pop_through((key,))
        ] == sorted(entries)


@pytest.mark.parametrize(
    "limits",
    [{}, {"fan_out": 6, "queue_capacity": 3}],
    ids=["one tier", "four spilling tiers"],
)
def test_wide_trie_with_skewed_prefix_matches_brute_force(frame, limits):
    rng = random.Random(1)
    messages = [
        ("user", "a"),
        ("bot", "a"),
        ("user", "bb"),
        ("use", "ra"),
        ("bot", "é🙂"),
    ]
    conversations = {
        rng.randint(-(2**20), 2**20): rng.choices(messages, k=rng.randint(1, 6))
        for _ in range(400)
    }
    conversations |= {
        2**40 + 5000 * n: [("system", "be brief")] * 3 + messages[: n % 2]
        for n in range(200)
    }
    trie = build_prefix_trie(
        frame(make_turn_rows(conversations), TURNS_SCHEMA).repartition(5), **limits
    )
    assert_same_rows(collect_trie_nodes(trie), reference_trie(conversations))
    assert {row.member_id: row.depth for row in trie.endings.collect()} == {
        conv_id: len(turns) for conv_id, turns in conversations.items()
    }


@pytest.mark.parametrize("band_turns", [1, 5])
def test_chains_and_branches_across_many_bands_match_brute_force(frame, band_turns):
    rng = random.Random(3)
    messages = [("user", "a"), ("bot", "bb")]
    conversations = {500: rng.choices(messages, k=40)}
    for conv_id in rng.sample(range(1, 1000, 2), 60):
        parent_turns = rng.choice(list(conversations.values()))
        conversations[conv_id] = parent_turns[: rng.randint(0, 45)] + rng.choices(
            messages, k=rng.choice([0, 0, 1, 5, 12])
        )
    duplicate_rows = [(2000, None, "user", "again")] * 15
    conv_ids_df = frame([(conv_id,) for conv_id in (*conversations, 0)], "conv_id long")
    turns_df = frame(
        make_turn_rows(conversations) + duplicate_rows, TURNS_SCHEMA
    ).repartition(3)
    trie = build_prefix_trie(
        turns_df, conv_ids_df, fan_out=9, queue_capacity=3, band_turns=band_turns
    )
    assert_same_rows(
        collect_trie_nodes(trie),
        reference_trie(conversations | {0: [], 2000: [("user", "again")] * 15}),
    )


def test_sample_matches_brute_force(spark, sample_dir):
    conversations = {}
    for row in sorted(
        read_sample_rows(sample_dir, "conversations"), key=lambda row: row["turn"]
    ):
        conversations.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
    assert_same_rows(
        collect_as_dicts(conversation_prefixes(spark, sample_dir).drop("turn", "size")),
        reference_trie(conversations),
    )


def test_handles_edge_cases_and_very_long_conversations(frame):
    long_text = "x" * 2_000_000
    many_turns = [("user", str(n)) for n in range(150)]
    rows = [
        (1, 5, "user", long_text),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "user", long_text),
    ]
    rows += (
        [(None, 0, "user", "lost")]
        + [(3, 0, "user", "twice")] * 2
        + make_turn_rows({4: many_turns, 5: many_turns[:-1]})
    )
    conv_ids_df = frame([(0,), (1,), (1,), (None,), (9,)], "conv_id long")
    trie = build_prefix_trie(
        with_conflicting_columns(frame(rows, TURNS_SCHEMA)).withColumn(
            "depth", lit("mine")
        ),
        conv_ids_df,
    )
    expected = dict.fromkeys((1, 2), [("", ""), ("user", long_text)]) | {
        3: [("user", "twice")] * 2,
        4: many_turns,
        5: many_turns[:-1],
    }
    assert_same_rows(
        collect_trie_nodes(trie), reference_trie(expected | {0: [], 9: []})
    )


def test_orders_tied_turns_consistently_and_uses_custom_size(frame):
    rows = [
        (1, 0, "user", "a b c"),
        (1, 0, "user", "d e"),
        (2, 7, "user", "d e"),
        (2, 7, "user", "a b c"),
    ]
    nodes = (
        build_prefix_trie(frame(rows, TURNS_SCHEMA), size=size(split("text", " ")))
        .nodes.orderBy("depth")
        .collect()
    )
    assert [node.n_convs for node in nodes] == [2, 2, 2] and nodes[0].saved_tokens == 5


def test_conversations_can_be_reconstructed_from_nodes_and_last_turns(frame):
    rng = random.Random(2)
    messages = [("user", "a"), ("bot", "a"), (None, "é🙂"), ("user", None)]
    rows = [
        (conv_id, rng.choice([None, 1, 1, 2]), *rng.choice(messages))
        for conv_id in rng.choices(range(60), k=200)
    ]
    turns_df = frame([*rows, (None, 0, "user", "lost")], TURNS_SCHEMA)
    trie = build_prefix_trie(turns_df)
    nodes = {
        (node.conv_id, node.depth): node
        for node in with_last_turns(trie.nodes, turns_df, band_turns=2).collect()
    }

    def reconstruct_prefix(conv_id, depth):
        node = nodes[conv_id, depth]
        return (
            (
                *reconstruct_prefix(node.parent_conv_id, depth - 1),
                (node.role, node.text),
            )
            if depth
            else ()
        )

    reconstructed = [
        (ending.member_id, *turn)
        for ending in trie.endings.collect()
        for turn in reconstruct_prefix(ending.conv_id, ending.depth)
    ]
    assert sorted(reconstructed) == sorted(
        (conv_id, role or "", text or "") for conv_id, _, role, text in rows
    )
    assert (
        len({reconstruct_prefix(*node_key) for node_key in nodes})
        == trie.nodes.count()
        < len(rows)
    )


def test_empty_input_returns_no_nodes(frame):
    assert collect_trie_nodes(build_prefix_trie(frame([], TURNS_SCHEMA))) == []
