"""Mix sources to target weights with hash-threshold sampling, using only DataFrame operations.

Every document gets a deterministic hash. A source is repeated in full as many times as its target allows, and documents
whose hash is below the source's threshold are sampled once more. The threshold comes from a histogram of sizes by hash
bucket; only the bucket in which the budget runs out is refined. No document is sorted or shuffled, and the samples are
nested: a larger budget selects a superset of what a smaller one selects.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    call_function,
    col,
    count_if,
    greatest,
    inline,
    least,
    lit,
    nullifzero,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_mod,
    when,
    xxhash64,
    zeroifnull,
)

from tripstats.functions import ColumnOrName, as_column
from tripstats.llm.frames import restore_input_columns, alias_input_columns
from tripstats.operators.joins import join_lookup
from tripstats.operators.ranking import with_row_number
from tripstats.storage.workspace import Scratch, materialize

_HASH_BITS = 60
_BUCKET_BITS = 10


def word_count(text: ColumnOrName) -> Column:
    """Return the number of words in a text, or 0 for null."""
    return zeroifnull(regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``weights``, in code point order with null last."""
    ranked = with_row_number(
        docs.select(col(source).alias("source")).distinct(),
        [],
        [asc_nulls_last("source")],
        "rank",
    )
    weight = lit([float(value) for value in weights])[
        (col("rank") % len(weights)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_repeats: int = 1,
    size: ColumnOrName | None = None,
    source: str = "source",
    identity: Sequence[ColumnOrName] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size``, its source's ``source_size`` and ``target``, and the number of ``copies`` to sample.

    ``weights`` has the columns ``source`` and ``weight``. The budget, ``budget_share`` of the total size, is allocated
    to sources by weight. Each target is capped at ``max_repeats`` times its source's size, and the excess is
    redistributed to the other sources. Each source's sampled size is within half a document of its target. ``size``
    defaults to the word count of ``text``.

    Null is treated as a regular source. A source with no positive weight, or with zero size, gets no copies. A null or
    negative size counts as 0. Rows with the same ``identity`` all count, and are selected or skipped together.
    """
    if budget_share < 0 or max_repeats < 1:
        raise ValueError(
            "budget_share must not be negative, and max_repeats must be 1 or more"
        )
    df = alias_input_columns(
        docs,
        source=source,
        size=greatest(
            (word_count("text") if size is None else as_column(size)).cast("long"),
            lit(0),
        ),
        draw=shiftrightunsigned(xxhash64(lit(seed), *identity), 64 - _HASH_BITS),
    )
    doc_sizes = materialize(df.select("source", "size", "draw"))
    with Scratch() as scratch:
        targets = _compute_source_targets(doc_sizes, weights, budget_share, max_repeats)
        thresholds = _compute_hash_thresholds(
            doc_sizes, targets.filter("need > 0").select("source", "need")
        )
        plan = scratch.keep(
            join_lookup(targets, thresholds, ["source"], null_safe=True)
        )
    planned = join_lookup(
        df, plan, ["source"], null_safe=True, spread_by=["draw"], measure_on=doc_sizes
    )
    copies = col("whole") + (col("draw") < zeroifnull("threshold")).cast("int")
    return restore_input_columns(
        planned,
        docs,
        size="size",
        source_size="source_size",
        target="target",
        copies=copies.cast("int"),
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **options: object) -> DataFrame:
    """Return the mixed corpus: each row, unchanged, repeated as many times as ``plan_mix`` specifies for ``options``."""
    struct_col = "_" * max(map(len, docs.columns)) + "row"
    planned = plan_mix(docs.withColumn(struct_col, struct("*")), weights, **options)
    return planned.select(inline(array_repeat(struct_col, col("copies"))))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Compute each source's target size, split into full repeats (``whole``) and the remaining size (``need``)."""
    sizes_and_weights = doc_sizes.select("source", "size").unionByName(
        weights.select("source", "weight"), allowMissingColumns=True
    )
    sources = materialize(
        sizes_and_weights.groupBy("source").agg(
            zeroifnull(F.sum("size")).alias("source_size"),
            greatest(F.max("weight").cast("double"), lit(0.0)).alias("weight"),
        )
    )
    size = col("source_size")
    weight = col("weight")
    # Water-filling: raise the size per unit of weight until no further source reaches its cap.
    size_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * size_per_weight >= size * max_repeats
        total_size, num_capped, capped_size, uncapped_weight = sources.agg(
            F.sum(size),
            count_if(is_capped),
            F.sum(when(is_capped, size).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            break
        size_per_weight = max(
            size_per_weight,
            (total_size * budget_share - capped_size * max_repeats) / uncapped_weight,
        )
        prev_num_capped = num_capped
    target = least(weight * size_per_weight, (size * max_repeats).cast("double"))
    rounded_target = F.round(target).cast("long")
    return sources.select(
        "source",
        "source_size",
        target.alias("target"),
        zeroifnull(call_function("div", rounded_target, nullifzero(size))).alias(
            "whole"
        ),
        zeroifnull(try_mod(rounded_target, size)).alias("need"),
    )


def _compute_hash_thresholds(doc_sizes: DataFrame, remainders: DataFrame) -> DataFrame:
    """For each source, find the hash threshold below which the total document size is closest to its ``need``."""
    unresolved = remainders.withColumn("parent", lit(0).cast("long"))
    thresholds = []
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        doc_sizes = doc_sizes.select(
            "source",
            "size",
            "draw",
            shiftright("draw", shift + _BUCKET_BITS).alias("parent"),
        )
        doc_sizes = join_lookup(
            doc_sizes,
            unresolved,
            ["source", "parent"],
            "inner",
            null_safe=True,
            spread_by=["draw"],
        )
        if thresholds:
            doc_sizes = materialize(doc_sizes)
        histogram = doc_sizes.groupBy(
            "source", "need", shiftright("draw", shift).alias("bucket")
        ).agg(
            F.sum("size").alias("size"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
        preceding_size = F.sum("size").over(
            Window.partitionBy("source").orderBy("bucket")
        ) - col("size")
        boundary = materialize(
            histogram.withColumn("need", col("need") - preceding_size).filter(
                "0 <= need AND need < size"
            )
        )
        round_up = (2 * col("need") > col("size")).cast("int")
        thresholds.append(
            boundary.filter("low = high").select(
                "source", (col("low") + round_up).alias("threshold")
            )
        )
        unresolved = boundary.filter("low < high").select(
            "source", "need", col("bucket").alias("parent")
        )
        if unresolved.isEmpty():
            break
    return reduce(DataFrame.union, thresholds)
