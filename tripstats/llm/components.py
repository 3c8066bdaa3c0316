"""Connected components for graphs of any size, using only joins and aggregations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from tripstats.operators.joins import join_lookup
from tripstats.storage.workspace import Scratch, materialize


def connected_components(raw_edges_df: DataFrame) -> DataFrame:
    """Return each connected ``node`` with the smallest node in its component as ``root``.

    ``raw_edges_df`` has two columns of the same orderable type. Duplicate edges, self-loops and edges with a null
    endpoint are ignored.

    Each iteration hooks every node to its smallest neighbour and moves both endpoints of every edge to their parents,
    until the graph is a star forest (Liu and Tarjan 2019). The edge count never grows, and path lengths halve with
    each iteration. To limit skew, high-degree nodes are aggregated before the shuffle and salted in the joins.
    """
    with Scratch() as scratch:
        edges_df = materialize(
            _canonicalize_edges(raw_edges_df.toDF("a", "b"), col("a"), col("b"))
        )
        while not _is_star_forest(edges_df):
            previous_df, edges_df = edges_df, _hook_to_min_neighbour(edges_df)
            scratch.release(previous_df)
        roots_df = edges_df.select(col("lower").alias("node"), "lower").distinct()
        return scratch.keep(edges_df.union(roots_df).toDF("node", "root"))


def label_groups(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Assign component ids to a table deduplicated into ``nodes_df`` (``node``, ``copies``, ``first_id``).

    Returns the nodes that have duplicates or edges, with their ``root`` and the component's smallest id as
    ``component_id``.
    """
    with Scratch() as scratch:
        members_df = nodes_df.join(connected_components(edges_df), "node", "left")
        members_df = members_df.filter(col("root").isNotNull() | (col("copies") > 1))
        members_df = materialize(
            members_df.withColumn("root", coalesce("root", "node"))
        )
        component_ids_df = members_df.groupBy("root").agg(
            F.min("first_id").alias("component_id")
        )
        return scratch.keep(
            join_lookup(members_df, component_ids_df, ["root"], spread_by=["node"])
        )


def _canonicalize_edges(edges_df: DataFrame, a: Column, b: Column) -> DataFrame:
    return (
        edges_df.filter(a != b)
        .select(greatest(a, b).alias("node"), least(a, b).alias("lower"))
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    nodes_df = edges_df.select("node", lit(True).alias("down")).union(
        edges_df.select("lower", lit(False))
    )
    return (
        nodes_df.groupBy("node")
        .agg((bool_or("down") & (count("*") > 1)).alias("inner"))
        .filter("inner")
        .isEmpty()
    )


def _hook_to_min_neighbour(edges_df: DataFrame) -> DataFrame:
    with Scratch() as scratch:
        parents_df = materialize(
            edges_df.groupBy("node").agg(F.min("lower").alias("hook"))
        )
        rewired_df = join_lookup(edges_df, parents_df, ["node"], spread_by=["lower"])
        upper = when(col("lower") == col("hook"), col("node")).otherwise(col("hook"))
        rewired_df = rewired_df.select(upper.alias("upper"), "lower")
        rewired_df = join_lookup(
            rewired_df,
            parents_df,
            {"lower": "node"},
            spread_by=["upper"],
            measure_on=edges_df,
        )
        return scratch.keep(
            _canonicalize_edges(rewired_df, col("upper"), coalesce("hook", "lower"))
        )
