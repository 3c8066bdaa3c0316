"""Task-local edge reduction, so that the connected components search has fewer edges and shorter paths."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tripstats.llm.arrays import union_sets
from tripstats.storage.workspace import materialize


def reduce_to_spanning_forests(
    links: DataFrame, links_per_task: int = 2**20
) -> DataFrame:
    """Hash-bucket the edges (two long columns) and replace each bucket with a star forest of equal connectivity."""
    links = materialize(links.toDF("a", "b").filter("a != b"))
    n_buckets = max(math.ceil(links.count() / links_per_task), 1)
    bucketed_links = links.withColumn("share", pmod(xxhash64("a", "b"), lit(n_buckets)))
    return bucketed_links.groupBy("share").applyInArrow(
        _build_star_forest, "a long, b long"
    )


def _build_star_forest(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()]),
        return_inverse=True,
    )
    roots = np.arange(nodes.size)
    union_sets(roots, *np.split(endpoints, 2))
    return pa.table({"a": nodes, "b": nodes[roots]})
