"""Pack document chunks into training sequences by minimum bin slack (Gupta and Ho 1999; Fleszar and Hindi 2002).

Chunks of equal length are interchangeable, so the plan is built from the length histogram, which has at most
``capacity`` rows regardless of corpus size. A chunk's rank among those of the same length then determines its position.

Whole chunks can't always fill the bins, for example with many copies of a text just over half the capacity. In that
case the bins with the most slack are dropped, and their chunks are split to fill the emptiest remaining bins.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    substring,
    zeroifnull,
)

from tripstats.functions import ColumnOrName
from tripstats.llm.frames import (
    with_row_number_by_hash,
    restore_input_columns,
    alias_input_columns,
)
from tripstats.storage.workspace import materialize

_ID_BYTES = 4

# The chunk counts by length for one bin, and the number of bins packed that way.
Pattern = tuple[dict[int, int], int]


class _PackingSegment(NamedTuple):
    """A token range of the concatenated chunks of one length, mapped to equal-sized slots in consecutive sequences.

    The token at index ``origin`` would map to ``slot_offset`` in ``first_sequence``.
    """

    planned: int
    first_token: int
    end_token: int
    origin: int
    slot_size: int
    slot_offset: int
    first_sequence: int


def pack_pieces(
    chunks: DataFrame, capacity: int, max_surplus: float = math.inf
) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` in that sequence, from 0 without gaps.

    ``chunks`` has ``doc_id``, ``start`` and ``length``, as returned by ``tokenize_into_chunks``. Duplicate chunks are
    placed separately. A chunk with a null or non-positive length gets nulls; one longer than ``capacity`` is an error.
    The chunks are materialized and shuffled once, so drop unneeded columns first.

    Every sequence starts with whole chunks selected by subset sum. The number of sequences exceeds the minimum needed
    to hold all tokens by at most the fraction ``max_surplus``. To meet that limit, a chunk may be split into several
    rows, each with its own ``start``, ``length`` and, if present, ``token_ids``. By default no chunk is split.
    """
    if max_surplus < 0:
        raise ValueError("max_surplus must not be negative")
    # Move the token ids to their working column instead of copying them, so they are materialized only once.
    token_cols = {name: name for name in chunks.columns if name == "token_ids"}
    size = greatest(col("length").cast("long"), lit(0))
    df = alias_input_columns(
        chunks, doc_id="doc_id", start="start", length="length", size=size, **token_cols
    )
    df = materialize(
        df.drop(*(df.columns[chunks.columns.index(name)] for name in token_cols))
    )
    plan = list(
        _plan_segments(
            *_prune_patterns(
                _collect_length_histogram(df, capacity), capacity, max_surplus
            ),
            capacity,
        )
    )
    plan = pa.table(
        {
            name: pa.array([segment[i] for segment in plan], pa.int64())
            for i, name in enumerate(_PackingSegment._fields)
        }
    )

    ranked = with_row_number_by_hash(
        df, ["size"], ["doc_id", "start"], "rank"
    ).withColumn("token", expr("rank * size"))
    overlaps = expr(
        "size = planned AND first_token < token + size AND token < end_token"
    )
    assigned = ranked.join(
        broadcast(df.sparkSession.createDataFrame(plan)), overlaps, "left"
    ).withColumns(
        {
            "low": expr("greatest(token, first_token) - origin"),
            "high": expr("least(token + size, end_token) - origin"),
        }
    )
    fragments = assigned.withColumn(
        "slot",
        explode_outer(expr("sequence(low DIV slot_size, (high - 1) DIV slot_size)")),
    )
    low = expr("greatest(low, slot * slot_size)")
    high = expr("least(high, (slot + 1) * slot_size)")
    chunk_offset = zeroifnull(low + expr("origin - token"))
    length = coalesce(high - low, "length")
    fragment_cols = {
        "start": col("start") + chunk_offset,
        "length": length,
        "token_ids": slice_token_ids("token_ids", chunk_offset, length),
    }
    return restore_input_columns(
        fragments,
        chunks,
        **{
            name: fragment_cols[name].cast(chunks.schema[name].dataType)
            for name in ("start", "length", *token_cols)
        },
        sequence_id=expr("first_sequence + slot"),
        offset=col("slot_offset") + low % col("slot_size"),
    )


def slice_token_ids(token_ids: ColumnOrName, offset: Column, length: Column) -> Column:
    """Return ``length`` of a chunk's token ids, starting at the zero-based token ``offset``."""
    return substring(token_ids, _ID_BYTES * offset + 1, _ID_BYTES * length)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, its chunks' ``doc_ids`` and ``offsets``, and its ``token_ids``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "token_ids"))
    ).alias("pieces")
    return (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            aggregate(
                "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
        )
    )


def generate_min_slack_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[Pattern]:
    """Yield packing patterns, as chunk counts by length and a repeat count, that together cover every chunk.

    Each bin takes the longest remaining chunk, since long chunks are the hardest to place, and then the remaining
    chunks that minimize its slack. The pattern is repeated until too few chunks of one of its lengths remain.
    """
    remaining = dict(histogram)
    lengths = sorted(remaining)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        pattern = _solve_subset_sum(remaining, lengths, capacity - longest)
        remaining[longest] += 1
        pattern[longest] = pattern.get(longest, 0) + 1
        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= repeats * count
            if not remaining[length]:
                del lengths[bisect_right(lengths, length) - 1]
        yield pattern, repeats


def _solve_subset_sum(
    available: Mapping[int, int], lengths: list[int], max_sum: int
) -> dict[int, int]:
    """Return the chunk counts by length with the largest total up to ``max_sum``, preferring longer chunks.

    Bit s of ``reachable`` is set if the lengths tried so far can sum to s.
    """
    reachable = 1
    sum_mask = (2 << max_sum) - 1
    history = []
    for i in reversed(range(bisect_right(lengths, max_sum))):
        length = lengths[i]
        history.append((length, reachable))
        usable = min(available[length], max_sum // length)
        group_size = 1
        while usable:
            group_size = min(group_size, usable)
            reachable |= (reachable << group_size * length) & sum_mask
            usable = usable - group_size
            group_size = 2 * group_size
        if reachable >> max_sum:
            break
    total, counts = reachable.bit_length() - 1, {}
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            total -= length
            counts[length] = counts.get(length, 0) + 1
    return counts


def _collect_length_histogram(chunks: DataFrame, capacity: int) -> dict[int, int]:
    capped_length = least("length", lit(capacity + 1))
    histogram = dict(
        chunks.filter("length > 0").groupBy(capped_length).count().collect()
    )
    if capacity + 1 in histogram:
        raise ValueError(f"{histogram[capacity + 1]} pieces are longer than {capacity}")
    return histogram


def _count_tokens(counts: Mapping[int, int]) -> int:
    return sum(length * count for length, count in counts.items())


def _prune_patterns(
    histogram: Mapping[int, int], capacity: int, max_surplus: float
) -> tuple[list[Pattern], Counter]:
    """Drop the emptiest bins to satisfy ``max_surplus``.

    Returns the retained patterns, emptiest first, and the chunk counts by length from the dropped bins.
    """
    patterns = sorted(
        generate_min_slack_patterns(histogram, capacity),
        key=lambda pattern: _count_tokens(pattern[0]),
    )
    num_bins = sum(repeats for _, repeats in patterns)
    min_bins = -(-_count_tokens(histogram) // capacity)
    excess_bins = num_bins - int(min(num_bins, (1 + max_surplus) * max(min_bins, 1)))
    retained_patterns = []
    unassigned_counts = Counter()
    for counts, repeats in patterns:
        if num_dropped := min(repeats, excess_bins):
            unassigned_counts.update(
                {length: count * num_dropped for length, count in counts.items()}
            )
            excess_bins -= num_dropped
        if num_dropped < repeats:
            retained_patterns.append((counts, repeats - num_dropped))
    return retained_patterns, unassigned_counts


def _plan_segments(
    patterns: list[Pattern], unassigned_counts: Counter, capacity: int
) -> Iterator[_PackingSegment]:
    """Yield a segment for each length in each pattern, plus segments that fill its slack with any unassigned chunks.

    Each pattern at least halves the remaining count of some length, and leaves that count below ``capacity``. So there
    are at most ``capacity * (log2(capacity) + 1)`` patterns, and in practice about one per length.
    """
    pending = [
        (length, length * count) for length, count in sorted(unassigned_counts.items())
    ]
    tokens_used, sequence_id = Counter(), 0
    for counts, repeats in patterns:
        offset = 0
        for length, count in sorted(counts.items(), reverse=True):
            first_token, tokens_used[length] = (
                tokens_used[length],
                tokens_used[length] + repeats * count * length,
            )
            yield _PackingSegment(
                length,
                first_token,
                tokens_used[length],
                first_token,
                count * length,
                offset,
                sequence_id,
            )
            offset += count * length
        slack, slack_used = capacity - offset, 0
        while pending and slack_used < repeats * slack:
            length, num_tokens = pending.pop()
            num_assigned = min(num_tokens, repeats * slack - slack_used)
            first_token, tokens_used[length] = (
                tokens_used[length],
                tokens_used[length] + num_assigned,
            )
            yield _PackingSegment(
                length,
                first_token,
                tokens_used[length],
                first_token - slack_used,
                slack,
                offset,
                sequence_id,
            )
            slack_used += num_assigned
            if num_assigned < num_tokens:
                pending.append((length, num_tokens - num_assigned))
        sequence_id += repeats
