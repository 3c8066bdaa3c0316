"""Build a prefix trie of conversations and aggregate subtree totals by time-forward processing (Chiang et al. 1995).

Spark sorts each shard's nodes by descending depth. A task scans them once in that order, and each node sends its totals
to its parent through a spillable priority queue.

A system prompt can be an ancestor of most of the trie, so nodes are sharded by member count (the conversations sharing
the prefix) rather than depth. Nodes with fewer than ``fan_out`` members form tier 0, those with fewer than its square
tier 1, and so on. A shard is a connected component of one tier, so it has fewer than ``fan_out`` branches. Spark sums
shard root totals by parent and feeds them into the pass over the parent's tier. A trillion conversations need four tiers.

Ids can also be skewed: one may hold a third of all turns, for example when a logger lost its session ids. Windows and
shards are therefore also split into depth ranges, called bands. A tier's bands are aggregated in parallel, and one pass
over their roots adds the totals of deeper bands.
"""

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import chain, groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    first,
    floor,
    inline,
    isnull,
    lag,
    lead,
    length,
    lit,
    log,
    monotonically_increasing_id,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tripstats.functions import ColumnOrName, as_column
from tripstats.llm.spilling_queue import SpillingQueue
from tripstats.operators.columns import FINGERPRINT_COLUMNS, with_fingerprint
from tripstats.operators.joins import join_lookup
from tripstats.operators.ranking import with_row_number
from tripstats.storage.workspace import Scratch, materialize

NODE_KEY = ["conv_id", "depth"]
TURNS_PER_BAND = 2**14
_BAND_KEY = ["member_id", "band"]
_TOTAL_COLUMNS = ["n_children", "n_leaves", "saved_tokens"]
# The ids of conversations ending at a node are sorted and serialised in ranges spanning this many bits.
_ID_RANGE_BITS = 16
_DIGEST_BATCH_SIZE = 4096


class PrefixTrie(NamedTuple):
    """A trie of conversation prefixes. Each node is keyed by its smallest member's ``conv_id`` and its ``depth``.

    ``nodes`` also holds the prefix's last ``turn`` in that conversation, that turn's ``size``, ``parent_conv_id``,
    counts of members (``n_convs``), children and subtree leaves, and ``saved_tokens``: the size saved in the subtree
    by storing each turn once instead of once per member. ``endings`` maps each conversation (``member_id``) to its
    terminal node.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    size: ColumnOrName | None = None,
    fan_out: int = 1024,
    queue_capacity: int = 2**18,
    band_turns: int = TURNS_PER_BAND,
) -> PrefixTrie:
    """Build a prefix trie from ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), with an empty root at depth 0.

    ``conversations`` may list additional ids; those without turns end at the root. A turn's ``size`` defaults to its
    length in code points and must depend only on role and text. The last three parameters limit per-task resource use
    and do not affect the result.

    A null role or text is treated as empty, and a null ``turn`` sorts first. All rows with the same ``turn`` are kept,
    including duplicates, and ordered by a hash of role and text. Rows with a null ``conv_id`` are ignored. If there are
    no conversations, there is no root. Texts of any length are hashed to 128 bits during the scan and never shuffled.
    """
    if fan_out < 2 or queue_capacity < 1 or band_turns < 1:
        raise ValueError(
            "fan_out must be 2 or more, and queue_capacity and band_turns 1 or more"
        )
    size = (
        zeroifnull(length("text") if size is None else as_column(size))
        .cast("long")
        .alias("size")
    )
    with Scratch() as scratch:
        with Scratch() as path_scratch:
            banded_turns = _assign_bands(
                materialize(_hash_turns(turns, size).drop("role", "text")), band_turns
            )
            steps = path_scratch.keep(
                _select_node_and_end_steps(
                    _paths(banded_turns, conversations, band_turns), fan_out
                )
            )
        steps = scratch.keep(steps)
        zero = lit(0).cast("long")
        saved_tokens = (col("n_convs") - 1) * col("size")
        nodes = steps.filter("member_id = conv_id").drop("member_id", "ends")
        nodes = nodes.withColumns(dict(zip(_TOTAL_COLUMNS, (zero, zero, saved_tokens))))
        aggregated_tiers = []
        for tier, has_band_roots in sorted(
            nodes.groupBy("tier").agg(bool_or("band_root")).collect()
        ):
            tier_nodes = nodes.filter(col("tier") == tier)
            if aggregated_tiers:
                roots = reduce(DataFrame.unionByName, aggregated_tiers).filter(
                    col("parent_tier") == tier
                )
                tier_nodes = _add_shard_totals_to_parents(
                    tier_nodes, roots, _TOTAL_COLUMNS
                )
            if has_band_roots:
                tier_nodes = _with_descendant_band_totals(
                    tier_nodes, steps.filter(col("tier") == tier), queue_capacity
                )
            aggregated_tiers.append(
                scratch.keep(
                    _propagate_shard_totals(
                        tier_nodes, ["shard", "band"], queue_capacity
                    )
                )
            )
    aggregated_nodes = reduce(DataFrame.unionByName, aggregated_tiers or [nodes])
    aggregated_nodes = aggregated_nodes.select(
        *NODE_KEY, "parent_conv_id", "n_convs", *_TOTAL_COLUMNS, "turn", "size"
    )
    return PrefixTrie(
        aggregated_nodes, steps.filter("ends").select(*NODE_KEY, "member_id")
    )


def with_ending_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a hash of the sorted, comma-joined ids of the conversations ending there.

    The digest identifies a group of duplicate conversations without listing them. No group has to fit in memory: its
    ids are serialised in parallel in bounded ranges, and only the hashing step reads those ranges sequentially.
    """
    joined_ids = array_join(
        sort_array(collect_list("member_id")).cast("array<string>"), ","
    ).cast("binary")
    id_chunks = trie.endings.groupBy(
        *NODE_KEY, shiftright("member_id", _ID_RANGE_BITS).alias("range")
    ).agg(joined_ids.alias("ids"))
    sorted_chunks = (
        id_chunks.repartition(*NODE_KEY)
        .sortWithinPartitions(*NODE_KEY, "range")
        .drop("range")
    )
    digests = sorted_chunks.mapInArrow(
        _compute_digests, "conv_id long, depth long, ends_sha256 string"
    )
    return trie.nodes.join(digests, NODE_KEY, "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )


def with_last_turns(
    nodes: DataFrame, turns: DataFrame, band_turns: int = TURNS_PER_BAND
) -> DataFrame:
    """Add the ``role`` and ``text`` of each node's last turn (null for the root) to the trie built from ``turns``.

    Together with the trie's endings, the result represents every conversation while storing shared turns only once.
    Each node takes its turn from its smallest member, so the join is one-to-one regardless of member count.
    """
    depth = col("band") * band_turns + row_number().over(
        Window.partitionBy(*_BAND_KEY).orderBy("turn", *FINGERPRINT_COLUMNS)
    )
    keyed_turns = (
        _assign_bands(_hash_turns(turns), band_turns)
        .select("member_id", depth, "role", "text")
        .toDF(*NODE_KEY, "role", "text")
    )
    return nodes.join(keyed_turns.hint("merge"), NODE_KEY, "left")


def _hash_turns(turns: DataFrame, *extra_columns: Column) -> DataFrame:
    content_columns = [coalesce(name, lit("")).alias(name) for name in ("role", "text")]
    normalised_turns = turns.select(
        col("conv_id").cast("long").alias("member_id"),
        "turn",
        *extra_columns,
        *content_columns,
    )
    return with_fingerprint(
        normalised_turns.dropna(subset="member_id"), ["role", "text"]
    )


def _assign_bands(turns: DataFrame, band_turns: int) -> DataFrame:
    """Add each turn's zero-based ``band``, and ``goes_on``: whether its conversation continues in the next band."""
    single_band_columns = {"band": lit(0).cast("long"), "goes_on": lit(False)}
    long_conversations = materialize(
        turns.groupBy("member_id").count().filter(col("count") > band_turns)
    )
    if long_conversations.isEmpty():
        return turns.withColumns(single_band_columns)
    turns = join_lookup(
        turns,
        long_conversations,
        ["member_id"],
        spread_by=["turn", *FINGERPRINT_COLUMNS],
    )
    # A unique tie-breaker lets the sort spread duplicate rows across range partitions.
    turns = materialize(turns.withColumn("serial", monotonically_increasing_id()))
    numbered_turns = with_row_number(
        turns.dropna(subset="count"),
        ["member_id"],
        ["turn", *FINGERPRINT_COLUMNS, "serial"],
        "place",
    )
    band = expr(f"place DIV {band_turns:d}")
    numbered_turns = numbered_turns.withColumns(
        {"band": band, "goes_on": (band + 1) * band_turns < col("count")}
    ).drop("place")
    return (
        turns.filter(isnull("count"))
        .withColumns(single_band_columns)
        .unionByName(numbered_turns)
        .drop("count", "serial")
    )


def _paths(
    turns: DataFrame, conversations: DataFrame | None, band_turns: int
) -> DataFrame:
    """Return one row (a step) per conversation and depth, with the fingerprint of the prefix up to that depth.

    The first band starts with the root. Later bands start with a copy of the previous band's last step, marked ``echo``.
    """
    if conversations is not None:
        conversation_ids = (
            conversations.select(col("conv_id").cast("long").alias("member_id"))
            .dropna()
            .distinct()
        )
        turns = turns.unionByName(conversation_ids, allowMissingColumns=True).fillna(
            {"band": 0, "goes_on": False}
        )
    prefix_window = (
        Window.partitionBy(*_BAND_KEY)
        .orderBy("turn", *FINGERPRINT_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    depth_offset = col("band") * band_turns
    is_turn = col("size").isNotNull()
    turns = turns.withColumns(
        {
            "depth": depth_offset + count("size").over(prefix_window),
            "opens": row_number().over(prefix_window) == 1,
        }
    )
    # Hashing each turn with its depth makes the running XOR depend on the order of the turns.
    turns = turns.withColumns(
        {
            name: bit_xor(when(is_turn, xxhash64(name, "depth"))).over(prefix_window)
            for name in FINGERPRINT_COLUMNS
        }
    )
    zero_columns = [lit(0).alias(name) for name in ("size", *FINGERPRINT_COLUMNS)]
    start_step = struct(
        lit(None).alias("turn"),
        depth_offset.alias("depth"),
        *zero_columns,
        (depth_offset > 0).alias("echo"),
    )
    turn_step = struct(
        "turn", "depth", "size", *FINGERPRINT_COLUMNS, lit(False).alias("echo")
    )
    steps = array_compact(
        array(when(col("opens"), start_step), when(is_turn, turn_step))
    )
    return _chain_band_fingerprints(
        materialize(turns.select(*_BAND_KEY, "goes_on", inline(steps))), band_turns
    )


def _chain_band_fingerprints(paths: DataFrame, band_turns: int) -> DataFrame:
    """Combine band-local fingerprints with those of earlier bands so that each covers the full conversation prefix."""
    band_ends = paths.filter(
        col("goes_on") & (col("depth") == (col("band") + 1) * band_turns)
    )
    if band_ends.isEmpty():
        return paths
    prefix_window = Window.partitionBy("member_id").orderBy("band")
    prefix_fingerprint = struct(
        *(bit_xor(name).over(prefix_window).alias(name) for name in FINGERPRINT_COLUMNS)
    )
    band_prefixes = band_ends.select(
        "member_id", col("band") + 1, prefix_fingerprint
    ).toDF(*_BAND_KEY, "earlier")
    full_fingerprint = {
        name: col(name).bitwiseXOR(zeroifnull(f"earlier.{name}"))
        for name in FINGERPRINT_COLUMNS
    }
    return (
        join_lookup(paths, band_prefixes, _BAND_KEY, spread_by=["depth"])
        .withColumns(full_fingerprint)
        .drop("earlier")
    )


def _select_node_and_end_steps(paths: DataFrame, fan_out: int) -> DataFrame:
    """Keep the steps where a conversation is its node's smallest member, ``ends``, or passes through a ``band_root``.

    ``posts`` marks nodes that send their totals to a parent in the same tier. Band roots are excluded because their
    parents are in another shard.
    """
    member_aggregates = F.min("member_id").alias("conv_id"), count("*").alias("n_convs")
    shared_prefixes = (
        paths.filter("NOT echo")
        .groupBy(*FINGERPRINT_COLUMNS)
        .agg(*member_aggregates)
        .filter("n_convs > 1")
    )
    steps = join_lookup(
        paths, shared_prefixes, FINGERPRINT_COLUMNS, spread_by=["member_id"]
    ).drop(*FINGERPRINT_COLUMNS)
    steps = steps.withColumn("conv_id", coalesce("conv_id", "member_id")).fillna(
        {"n_convs": 1}
    )
    steps = steps.withColumn("tier", floor(log(float(fan_out), "n_convs")))
    depth_window = Window.partitionBy(*_BAND_KEY).orderBy("depth")
    parent_tier = lag("tier").over(depth_window)
    is_band_start = lag("echo", default=False).over(depth_window)
    topology_columns = {
        "parent_conv_id": lag("conv_id").over(depth_window),
        "parent_tier": parent_tier,
        "posts": parent_tier.eqNullSafe(col("tier")) & ~is_band_start,
        "band_root": parent_tier.eqNullSafe(col("tier")) & is_band_start,
        "ends": lead("depth").over(depth_window).isNull() & ~col("goes_on"),
        "shard": F.min("conv_id").over(Window.partitionBy(*_BAND_KEY, "tier")),
    }
    steps = steps.withColumns(topology_columns).filter(
        "NOT echo AND (member_id = conv_id OR ends OR band_root)"
    )
    return steps.drop("echo", "goes_on")


def _add_shard_totals_to_parents(
    nodes: DataFrame, roots: DataFrame, total_columns: list[str]
) -> DataFrame:
    """Add the shard roots' ``total_columns`` to those of their parents, counting each root as one child."""
    roots_by_parent = roots.withColumn("n_children", lit(1)).groupBy(
        "parent_conv_id", col("depth") - 1
    )
    child_totals = roots_by_parent.agg(
        struct(*(F.sum(name).alias(name) for name in total_columns))
    ).toDF(*NODE_KEY, "received")
    updated_totals = {
        name: col(name) + zeroifnull(f"received.{name}") for name in total_columns
    }
    return (
        nodes.join(child_totals, NODE_KEY, "left")
        .withColumns(updated_totals)
        .drop("received")
    )


def _with_descendant_band_totals(
    nodes: DataFrame, steps: DataFrame, queue_capacity: int
) -> DataFrame:
    """Add the totals of all descendant bands in the same tier to the deepest nodes of each band.

    The band roots, each with the totals of its own band, form a small forest with one level per band.
    """
    nodes = materialize(
        _add_shard_totals_to_parents(
            nodes, nodes.filter("band_root"), _TOTAL_COLUMNS[:1]
        )
    )
    roots = _propagate_shard_totals(
        nodes.filter("band > 0"), ["shard", "band"], queue_capacity
    ).filter("band_root")
    roots = roots.select(
        "conv_id",
        "band",
        struct("parent_conv_id", "depth").alias("in_trie"),
        *_TOTAL_COLUMNS,
    )
    band_window = Window.partitionBy("member_id").orderBy("band")
    parent_conv_id = lag("conv_id").over(band_window)
    root_conv_id = first("conv_id").over(band_window)
    edge_columns = {
        "parent_conv_id": parent_conv_id,
        "posts": parent_conv_id.isNotNull(),
        "shard": root_conv_id,
    }
    edges = (
        steps.filter("band_root")
        .withColumns(edge_columns)
        .filter("member_id = conv_id")
    )
    forest = edges.select("conv_id", "band", *edge_columns).join(
        roots.hint("merge"), ["conv_id", "band"]
    )
    forest = _propagate_shard_totals(
        forest.withColumnRenamed("band", "depth"), ["shard"], queue_capacity
    )
    return _add_shard_totals_to_parents(
        nodes, forest.select("in_trie.*", *_TOTAL_COLUMNS), _TOTAL_COLUMNS[1:]
    )


def _propagate_shard_totals(
    nodes: DataFrame, shard_key: list[str], queue_capacity: int
) -> DataFrame:
    """Aggregate subtree totals bottom-up within each shard."""
    input_columns = [*NODE_KEY, "parent_conv_id", "posts", *_TOTAL_COLUMNS]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with SpillingQueue(queue_capacity) as queue:
            for batch in batches:
                totals = np.array(
                    list(
                        _accumulate_totals(
                            _iter_rows(batch.select(input_columns)), queue
                        )
                    ),
                    np.int64,
                ).reshape(-1, len(_TOTAL_COLUMNS))
                yield pa.record_batch(
                    dict(zip(batch.schema.names, batch.columns))
                    | dict(zip(_TOTAL_COLUMNS, totals.T))
                )

    sorted_nodes = nodes.repartition(*shard_key).sortWithinPartitions(
        desc("depth"), "conv_id"
    )
    return sorted_nodes.mapInArrow(aggregate_partition, nodes.schema.toNullable())


def _accumulate_totals(
    nodes: Iterator[tuple], queue: SpillingQueue
) -> Iterator[tuple[int, int, int]]:
    """Yield each node's totals. Messages are prioritised by recipient sort key, so the current node's pop first."""
    for (
        conv_id,
        depth,
        parent_conv_id,
        sends_to_parent,
        n_children,
        n_leaves,
        saved_tokens,
    ) in nodes:
        for _, _, child_leaves, child_saved_tokens in queue.pop_through(
            (-depth, conv_id)
        ):
            n_children = n_children + 1
            n_leaves = n_leaves + child_leaves
            saved_tokens = saved_tokens + child_saved_tokens
        n_leaves = n_leaves if n_children else 1
        if sends_to_parent:
            queue.push((1 - depth, parent_conv_id, n_leaves, saved_tokens))
        yield n_children, n_leaves, saved_tokens


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_chunks(chunks: Iterator[tuple]) -> str:
        hasher = hashlib.sha256(next(chunks)[-1])
        for *_, ids in chunks:
            hasher.update(b"," + ids)
        return hasher.hexdigest()

    chunks_by_node = groupby(
        chain.from_iterable(map(_iter_rows, batches)), key=lambda chunk: chunk[:-1]
    )
    while rows := [
        (*node_key, hash_chunks(chunks))
        for node_key, chunks in islice(chunks_by_node, _DIGEST_BATCH_SIZE)
    ]:
        yield pa.record_batch(
            [list(values) for values in zip(*rows)], [*NODE_KEY, "ends_sha256"]
        )


def _iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))
