"""Balanced sharding that co-locates linked documents, using balanced label propagation (Ugander and Backstrom 2013).

Each linked document is first labelled with the smallest id among itself and its neighbours. Documents with the same
label start in the same shard, as a single weighted node, if any shard has capacity. Each pass then uses a join to find
the shard that holds most of each document's neighbours. Proposed moves are aggregated into flows by source shard,
target shard and priority, and admitted in descending priority while every shard stays within its size limits. Unlinked
documents are used to balance the shards. Only aggregates are collected to the driver, and their count depends on the
number of shards, not on the number of documents or groups.
"""

import heapq
import itertools
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tripstats.functions import ColumnOrName, as_column
from tripstats.llm.frames import (
    with_row_number_by_hash,
    restore_input_columns,
    alias_input_columns,
)
from tripstats.operators.joins import join_lookup
from tripstats.storage.workspace import Scratch, materialize

_BUCKETS_PER_SHARD = 256
# Proposed moves are aggregated into about this many histogram cells, with a minimum of a few per shard pair.
_MOVE_HISTOGRAM_CELLS = 2**17
_GAIN_CLASSES = 4
_LEADER_CLASSES = 8


class _ShardLimits(NamedTuple):
    """Minimum and maximum shard size, and the total size of unlinked documents available to fill undersized shards."""

    least: float
    most: float
    unlinked: int


def links_within_groups(docs: DataFrame, group_cols: list[str]) -> DataFrame:
    """Link each document to the smallest ``doc_id`` among the documents with the same ``group_cols`` values."""
    members = docs.select("doc_id", *group_cols)
    min_ids = members.groupBy(*group_cols).agg(
        F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last")
    )
    min_ids = min_ids.filter("_first < _last").drop("_last")
    linked = join_lookup(
        members, min_ids, group_cols, "inner", null_safe=True, spread_by=["doc_id"]
    )
    return linked.filter("doc_id != _first").select(
        col("doc_id").alias("a"), col("_first").alias("b")
    )


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    num_shards: int,
    size: ColumnOrName = "size",
    slack: float = 0.01,
    max_passes: int | None = None,
) -> DataFrame:
    """Add a zero-based ``shard`` and a consecutive zero-based ``slot`` within it, in deterministic pseudorandom order.

    ``links`` has two columns of document ids. No move takes a shard further than the fraction ``slack`` from the mean
    size, so a group that fits in no shard is split. Propagation runs until no shard admits a move, swaps stop helping,
    or ``max_passes`` is reached. The rows are materialized once, so pass only the columns you need.

    A null or negative size counts as 0. Duplicate rows share a shard and get separate slots. Rows with a null id have
    no links. Duplicate links, self-loops and links to unknown ids are ignored.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    df = alias_input_columns(
        docs, node="doc_id", size=greatest(as_column(size).cast("long"), lit(0))
    )
    with Scratch() as scratch:
        total_size = df.agg(F.sum("size")).first()[0] or 0
        min_load = (1 - slack) * total_size / num_shards
        max_load = (1 + slack) * total_size / num_shards
        links = links.toDF("node", "neighbour").filter("node != neighbour")
        symmetric_links = links.selectExpr(
            "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
        )
        edges = materialize(symmetric_links.distinct())
        loads = np.zeros(num_shards, np.int64)
        assignments = _assign_initial_shards(
            df.groupBy("node").agg(F.sum("size").alias("size")), edges, loads, max_load
        )
        limits, best_uncut = (
            _ShardLimits(min_load, max_load, total_size - loads.sum()),
            -1,
        )
        for pass_index in itertools.islice(itertools.count(), max_passes):
            previous, (assignments, should_continue, best_uncut) = (
                assignments,
                _propagate(assignments, edges, loads, limits, pass_index, best_uncut),
            )
            scratch.release(previous)
            if not should_continue:
                break
        df = scratch.keep(
            join_lookup(
                df,
                assignments.select("node", "shard"),
                ["node"],
                spread_by=["node", "size"],
            )
        )
    balanced = _balance_unassigned_rows(df, _bucket(loads, "node", "size"), loads)
    numbered = with_row_number_by_hash(balanced, ["shard"], ["node", "size"], "slot")
    return restore_input_columns(numbered, docs, shard="shard", slot="slot")


def _assign_initial_shards(
    nodes: DataFrame, edges: DataFrame, loads: np.ndarray, max_load: float
) -> DataFrame:
    """Assign each linked node an initial shard, with its whole group if that fits and individually otherwise."""
    with Scratch() as scratch:
        groups = edges.groupBy("node").agg(
            F.min(F.least("node", "neighbour")).alias("group")
        )
        members = materialize(nodes.join(groups, "node")).withColumn(
            "shard", lit(None).cast("int")
        )
        # Small groups share hash buckets. Each large group gets its own, and these can't outnumber the shared buckets.
        large_groups = (
            members.groupBy("group")
            .agg((F.sum("size") > max_load / _BUCKETS_PER_SHARD).alias("heavy"))
            .filter("heavy")
        )
        members = members.join(broadcast(materialize(large_groups)), "group", "left")
        bucket = when(col("heavy"), xxhash64("group")).otherwise(
            _bucket(loads, "group")
        )
        assigned_by_group = _balance_unassigned_rows(members, bucket, loads, max_load)
        return scratch.keep(
            _balance_unassigned_rows(
                assigned_by_group, _bucket(loads, "node", "size"), loads
            ).select("node", "size", "shard")
        )


def _bucket(loads: np.ndarray, *columns: str) -> Column:
    return pmod(xxhash64(*columns), lit(loads.size * _BUCKETS_PER_SHARD))


def _balance_unassigned_rows(
    df: DataFrame, bucket: Column, loads: np.ndarray, max_load: float = math.inf
) -> DataFrame:
    """Assign buckets of unassigned rows, largest first, to the least loaded shard, updating ``loads`` in place.

    A bucket that would push the shard over ``max_load`` stays unassigned.
    """
    df = df.withColumn("bucket", bucket)
    bucket_sizes = (
        df.filter("shard IS NULL")
        .groupBy("bucket")
        .agg(F.sum("size").alias("size"))
        .collect()
    )
    shard_by_bucket = {}
    load_heap = sorted((load, 0, shard) for shard, load in enumerate(loads))
    for bucket_id, size in sorted(
        bucket_sizes, key=lambda row: (-row.size, row.bucket)
    ):
        load, bucket_count, shard = load_heap[0]
        if load + size <= max_load:
            shard_by_bucket[bucket_id], loads[shard] = shard, load + size
            heapq.heapreplace(load_heap, (loads[shard], bucket_count + 1, shard))
    lookup = pa.table(
        {
            "bucket": pa.array(list(shard_by_bucket), pa.int64()),
            "home": pa.array(list(shard_by_bucket.values()), pa.int32()),
        }
    )
    df = df.join(broadcast(df.sparkSession.createDataFrame(lookup)), "bucket", "left")
    return df.withColumn("shard", coalesce("shard", "home")).drop("bucket", "home")


def _propagate(
    assignments: DataFrame,
    edges: DataFrame,
    loads: np.ndarray,
    limits: _ShardLimits,
    pass_index: int,
    best_uncut: int,
) -> tuple[DataFrame, bool, int]:
    """Run one pass and return the new assignments, whether to continue, and the highest uncut edge count so far.

    Updates ``loads`` in place. Unless the previous pass improved on ``best_uncut``, only one-way moves are made. These
    always increase the uncut edge count, which guarantees termination.
    """
    with Scratch() as scratch:
        # Neighbours that move simultaneously can oscillate. So in the first pass nodes only move towards smaller ids,
        # which co-locates a star graph in one pass. Later passes activate a random half of the nodes, or all one-way
        # moves if that moves more nodes.
        proposals = materialize(
            _propose_moves(
                assignments,
                edges.filter("neighbour < node") if pass_index == 0 else edges,
                loads.size,
            )
        )
        proposals = proposals.withColumn(
            "active", (xxhash64("node", lit(pass_index)) < 0) | lit(pass_index == 0)
        )
        flows = proposals.groupBy("shard", "target", "priority", "active")
        flows = flows.agg(
            F.sum("size").alias("size"),
            count("*").alias("nodes"),
            F.sum("at_home").alias("at_home"),
        )
        flows = flows.toArrow()
        uncut = int(flows["at_home"].to_numpy().sum()) if pass_index else -1
        flows = flows.drop_null()
        target_shards = _select_target_shards(flows, loads, limits)
        candidates = [
            (
                _filter_flows_to_targets(flows, target_shards),
                col("target").isin(target_shards) & ~col("shard").isin(target_shards),
            )
        ]
        if pass_index == 0 or uncut > best_uncut:
            candidates.insert(0, (flows.filter(flows["active"]), col("active")))
            if not any(
                _filter_admitted_flows(candidate_flows, loads, limits).num_rows
                for candidate_flows, _ in candidates
            ):
                candidates = [(flows, lit(True))]
        flows, is_active = max(
            candidates,
            key=lambda candidate: _filter_admitted_flows(candidate[0], loads, limits)[
                "nodes"
            ]
            .to_numpy()
            .sum(),
        )
        min_priority, has_moves = _compute_admission_thresholds(flows, loads, limits)
        thresholds = assignments.sparkSession.createDataFrame(
            pa.table({"target": np.arange(loads.size), "least": min_priority})
        )
        is_admitted = is_active & (col("priority") >= col("least"))
        shard = when(is_admitted, col("target")).otherwise(col("shard")).alias("shard")
        new_assignments = proposals.join(
            broadcast(thresholds), "target", "left"
        ).select("node", "size", shard)
        return (
            scratch.keep(new_assignments),
            has_moves or pass_index == 0,
            max(best_uncut, uncut),
        )


def _select_target_shards(
    flows: pa.Table, loads: np.ndarray, limits: _ShardLimits
) -> list[int]:
    """Select target shards for one-way moves, highest demand first. No such move cancels another's gain."""
    target = flows["target"].to_numpy()
    demand = np.bincount(target, flows["nodes"].to_numpy(), loads.size)
    target_shards, source_shards = [], set()
    for shard in np.argsort(-demand, kind="stable").tolist():
        if demand[shard] and shard not in source_shards:
            incoming = _filter_admitted_flows(
                _filter_flows_to_targets(
                    flows.filter(target == shard), [*target_shards, shard]
                ),
                loads,
                limits,
            )
            if incoming.num_rows:
                target_shards.append(shard)
                source_shards.update(incoming["shard"].to_pylist())
    return target_shards


def _filter_flows_to_targets(flows: pa.Table, target_shards: list[int]) -> pa.Table:
    return flows.filter(
        np.isin(flows["target"], target_shards)
        & ~np.isin(flows["shard"], target_shards)
    )


def _filter_admitted_flows(
    flows: pa.Table, loads: np.ndarray, limits: _ShardLimits
) -> pa.Table:
    min_priority, _ = _compute_admission_thresholds(flows, loads.copy(), limits)
    return flows.filter(
        flows["priority"].to_numpy() >= min_priority[flows["target"].to_numpy()]
    )


def _propose_moves(
    assignments: DataFrame, edges: DataFrame, num_shards: int
) -> DataFrame:
    """Return each node with a ``priority`` and a ``target`` shard, if any holds more of its neighbours than its own."""
    node_shards = assignments.select("node", col("shard").alias("target"))
    votes = join_lookup(
        edges, node_shards, {"neighbour": "node"}, "inner", spread_by=["node"]
    ).groupBy("node", "target")
    votes = votes.agg(count("*").alias("votes"), F.min("neighbour").alias("leader"))
    best_targets = (
        assignments.join(votes, "node", "left")
        .groupBy("node", "size", "shard")
        .agg(
            F.max(struct("votes", "leader", "target")).alias("best"),
            F.sum(when(col("target") == col("shard"), col("votes")).otherwise(0)).alias(
                "at_home"
            ),
        )
    )
    gain = col("best.votes") - col("at_home")
    # Rank by gain, then by leader, so nodes that follow the same neighbour move together and few groups are split.
    rank = (F.least(gain, lit(_GAIN_CLASSES)) - 1) * _LEADER_CLASSES + _hash_tiebreaker(
        "best.leader", _LEADER_CLASSES
    )
    rank = (rank + _hash_tiebreaker("node", 1024) / 1024) / (
        _GAIN_CLASSES * _LEADER_CLASSES
    )
    priority = floor(
        rank * max(_MOVE_HISTOGRAM_CELLS // num_shards**2, _GAIN_CLASSES)
    ).alias("priority")
    target = when(gain > 0, col("best.target")).alias("target")
    return best_targets.select("node", "size", "shard", "at_home", target, priority)


def _hash_tiebreaker(node_col: str, num_buckets: int) -> Column:
    return pmod(xxhash64(lit(num_buckets), node_col), lit(num_buckets))


def _compute_admission_thresholds(
    flows: pa.Table, loads: np.ndarray, limits: _ShardLimits
) -> tuple[np.ndarray, bool]:
    """Return the minimum priority each shard admits and whether any move is admitted, updating ``loads`` in place.

    All moves start out admitted, so that opposite moves offset each other. The fullest shard then repeatedly rejects
    its lowest-priority moves, until no shard is over its limit and the unlinked documents can fill the undersized ones.
    """

    def total_shortfall() -> float:
        return np.maximum(limits.least - loads, 0).sum()

    allowed_shortfall = max(total_shortfall(), limits.unlinked)
    source, target, priority, size = (
        flows[name].to_numpy() for name in ("shard", "target", "priority", "size")
    )
    max_loads = np.maximum(loads, limits.most)
    min_priority = np.zeros(loads.size, np.int64)
    np.add.at(loads, target, size)
    np.subtract.at(loads, source, size)
    order = np.lexsort((priority, target))
    admitted = np.split(order, np.searchsorted(target[order], np.arange(1, loads.size)))
    while (loads > max_loads).any() or total_shortfall() > allowed_shortfall:
        shard = np.where(
            [incoming.size > 0 for incoming in admitted], loads - max_loads, -np.inf
        ).argmax()
        min_priority[shard] = priority[admitted[shard][0]] + 1
        rejected, admitted[shard] = np.split(
            admitted[shard],
            [np.searchsorted(priority[admitted[shard]], min_priority[shard])],
        )
        loads[shard] -= size[rejected].sum()
        np.add.at(loads, source[rejected], size[rejected])
    return min_priority, any(incoming.size for incoming in admitted)
