"""Remove exact and near-duplicate passages across documents using compact windows.

1. For each of a few hash functions, a document's shingle hashes form a Cartesian tree. A node that is wide enough is a
   compact window: it represents all passages whose min-hash, or signature, is that node's hash. Only windows whose
   signature also occurs in another document are kept.
2. A document's windows are merged as intervals. Windows that overlap under enough hash functions become candidates.
3. A candidate whose context appears verbatim in an earlier document is marked as a duplicate without verification, so
   exact duplicates take linear time.
4. A signature's remaining candidates are grouped into a tile, with their words encoded as short codes. Each is verified
   against all earlier candidates that share enough of its min-hashes.
5. A skewed signature, with too many candidates for one tile, is hash-partitioned into blocks. The blocks first exchange
   their distinct shingles, which filters out in linear time the candidates that share only a common line.
6. Anything that still overflows a tile is a large cluster of near duplicates. Its blocks are searched individually and
   then pairwise, with pairs reporting only new coverage. That work is bounded per task, but quadratic in the number of
   blocks.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tripstats.llm.arrays import (
    get_binary_buffers,
    to_binary_array,
    concat_ranges,
    split_words,
    iter_text_slices,
    rebatch_by_group,
)
from tripstats.llm.compact_windows import (
    MatchSettings,
    Windows,
    compute_text_windows,
    compute_word_codes,
)
from tripstats.llm.frames import (
    bind_to_session,
    join_per_document,
    restore_input_columns,
    clone_session,
    alias_input_columns,
    remove_spans,
)
from tripstats.llm.passage_matching import (
    build_contexts,
    has_enough_shingles,
    extend_matches,
)
from tripstats.operators.columns import with_column_evaluated_once
from tripstats.operators.joins import join_lookup
from tripstats.storage.workspace import Scratch, materialize

# The variant is a hash of the text, which distinguishes rows that share an id.
_DOCUMENT_KEYS = ["doc_id", "variant"]
_WINDOWS_SCHEMA = "doc_id long, variant int, signature long, wording long"
# ``matched`` is a bitmask, relative to each of the ``starts``, of the shingles duplicated from the earlier ``source_id``.
_MATCH_COLUMNS = ["starts", "matched", "source_id"]
# A candidate also has its context's word codes in ``words``; ``skipped`` counts shingles truncated by the text's start.
_CANDIDATES_SCHEMA = (
    "doc_id long, variant int, starts array<long>, matched binary, source_id long, "
    "signature long, skipped long, words binary"
)
_SPAN_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "source_id": pa.int64(),
        "similarity": pa.float64(),
    }
)
# Approximate maximum number of windows per block. This bounds task memory without affecting what is compared.
_TILE_WINDOWS = 4096
_BATCH_ROWS = 2048
# Makes Spark delete a step's shuffle files once its stage is written, instead of at a later garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def with_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    shingle_words: int = 5,
    similarity: float = 0.8,
    hashes: int = 4,
    min_shared: int = 2,
) -> DataFrame:
    """Add the ``spans`` of at least ``min_words`` that exactly or nearly duplicate text in a document with a smaller id.

    A span consists of overlapping passages of ``min_words`` that each meet the Jaccard ``similarity`` threshold with an
    earlier passage, counting only shingles whose positions differ by at most one word. Each span has ``start`` and
    ``end`` UTF-8 byte offsets, from the first shared word to the last, the ``source_id`` of its longest match, and a
    ``similarity``: that of the whole span or the lower bound for each of its passages, whichever is greater.

    An exact duplicate is left in at most one of the documents that contain it. A near duplicate is compared with any
    earlier passage that shares ``min_shared`` of its ``hashes`` min-hashes; with the defaults, that has a probability
    above 97% at the similarity threshold. Duplicates within a document, or among rows that share an id, are ignored.
    Rows with a null id, or a null or empty text, have no spans. Each text is searched in full regardless of length,
    using about 150 bytes of memory per word.
    """
    if not (
        1 <= shingle_words <= min_words
        and 1 <= min_shared <= hashes
        and 0 < similarity <= 1
    ):
        raise ValueError(
            "needed: 1 <= shingle_words <= min_words, 1 <= min_shared <= hashes and 0 < similarity <= 1"
        )
    settings = MatchSettings(min_words, shingle_words, similarity, hashes, min_shared)
    df = alias_input_columns(
        docs,
        doc_id=col("doc_id").cast("long"),
        variant=F.hash("text"),
        text=_as_binary("text"),
    )
    texts = bind_to_session(
        df.select(*_DOCUMENT_KEYS, "text").dropna(),
        clone_session(docs.sparkSession, _SHUFFLE_CLEANUP_CONF),
    )
    matches = bind_to_session(_find_matches(texts, settings), docs.sparkSession)

    @arrow_udf(
        "array<struct<start: int, end: int, source_id: long, similarity: double>>"
    )
    def locate_spans(texts: pa.Array, doc_matches: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _merge_byte_spans(
                    text_slice, doc_matches.slice(offset, len(text_slice)), settings
                )
                for offset, text_slice in iter_text_slices(texts)
            ]
        )

    occurrences = matches.withColumn("start", explode("starts"))
    df = join_per_document(
        df,
        _collect_per_document(occurrences, "start", "matched", "source_id"),
        _DOCUMENT_KEYS,
        "left",
    )
    spans = locate_spans(
        when(col("listed").isNotNull(), col("text")), coalesce("listed", array())
    )
    return restore_input_columns(
        with_column_evaluated_once(df, "spans", spans), docs, spans="spans"
    )


def remove_repeated_passages(docs: DataFrame, **options: object) -> DataFrame:
    """Remove the ``spans`` found by ``with_repeated_passages`` from each row's ``text``, and add ``removed_bytes``.

    All rows are returned, and whitespace around a removed passage is preserved. A row with no duplicate passages keeps
    its text, even if null.
    """
    df = with_repeated_passages(
        alias_input_columns(docs, doc_id="doc_id", text="text"), **options
    )
    removed_bytes = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return restore_input_columns(
        df,
        docs,
        text=remove_spans(_as_binary("text"), col("spans")),
        spans="spans",
        removed_bytes=removed_bytes,
    )


def _as_binary(text: str) -> Column:
    return col(text).cast("binary")


def _collect_per_document(rows: DataFrame, *columns: str) -> DataFrame:
    return (
        rows.repartition(*_DOCUMENT_KEYS)
        .groupBy(*_DOCUMENT_KEYS)
        .agg(collect_list(struct(*columns)).alias("listed"))
    )


def _map_text_slices(
    texts: DataFrame,
    func: Callable[..., Iterator[dict]],
    settings: MatchSettings,
    schema: str,
) -> DataFrame:
    """Apply ``func`` to cache-sized slices of the texts. Its output must include ``owners``, row indices into the slice."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, text_slice in iter_text_slices(batch["text"]):
                rows = batch.slice(offset, len(text_slice))
                for columns in func(text_slice, rows, settings):
                    doc_indices = columns.pop("owners")
                    yield pa.record_batch(
                        {name: rows[name].take(doc_indices) for name in _DOCUMENT_KEYS}
                        | columns
                    )

    return texts.mapInArrow(process_batches, schema)


def _find_matches(texts: DataFrame, settings: MatchSettings) -> DataFrame:
    with Scratch() as scratch:
        with Scratch() as candidate_scratch:
            shared_windows = _collect_per_document(
                _find_shared_windows(texts, settings), "wording", "source_id"
            )
            texts_with_windows = join_per_document(
                texts, shared_windows, _DOCUMENT_KEYS, "inner"
            )
            candidates = candidate_scratch.keep(
                _map_text_slices(
                    texts_with_windows,
                    _merge_shared_windows,
                    settings,
                    _CANDIDATES_SCHEMA,
                )
            )

        partitioned = _assign_blocks(candidates.filter("source_id IS NULL"))
        skewed = _assign_blocks(
            materialize(
                _filter_by_shingle_overlap(partitioned.filter("blocks > 1"), settings)
            )
        )
        intra_block = _compared(
            partitioned.filter("blocks = 1").unionByName(skewed), settings
        )
        intra_block = materialize(
            intra_block.withColumn("words", when(col("blocks") > 1, col("words")))
        )

        block_pairs = intra_block.withColumn(
            "other", explode(expr("array_remove(sequence(0, blocks - 1), block)"))
        )
        pair_key = xxhash64(
            "signature", least("block", "other"), greatest("block", "other")
        )
        cross_block = _compared(
            block_pairs.filter("blocks > 1").withColumns(
                {"tile": pair_key, "blocks": lit(1)}
            ),
            settings,
        )

        matches = [
            df.select(*_DOCUMENT_KEYS, *_MATCH_COLUMNS)
            for df in (candidates, intra_block, cross_block)
        ]
        return scratch.keep(
            matches[0].union(matches[1]).union(matches[2]).dropna(subset="source_id")
        )


def _find_shared_windows(texts: DataFrame, settings: MatchSettings) -> DataFrame:
    """Return the windows whose signature occurs in multiple documents, each with the first document with its ``wording``."""
    with Scratch() as scratch:
        windows = materialize(
            _map_text_slices(
                texts, _extract_distinct_windows, settings, _WINDOWS_SCHEMA
            )
        )
        signatures = windows.groupBy("signature").agg(
            count("*").alias("weight"),
            (F.min("doc_id") < F.max("doc_id")).alias("shared"),
        )
        signatures = materialize(signatures.filter("shared").drop("shared"))
        shared_windows = join_lookup(
            windows,
            signatures,
            ["signature"],
            "left_semi",
            spread_by=["doc_id"],
            measure_on=signatures,
        )
        shared_windows = scratch.keep(shared_windows.drop("signature"))
    wording_stats = shared_windows.groupBy("wording").agg(
        count("*").alias("weight"), F.min("doc_id").alias("source_id")
    )
    wording_stats = materialize(wording_stats)
    return join_lookup(
        shared_windows,
        wording_stats.filter("weight > 1"),
        ["wording"],
        spread_by=["doc_id"],
        measure_on=wording_stats,
    )


def _extract_distinct_windows(
    texts: list[bytes], _rows: pa.RecordBatch, settings: MatchSettings
) -> Iterator[dict]:
    windows = compute_text_windows(split_words(texts), settings)
    windows = windows.take(
        np.sort(np.unique(windows.wordings + windows.owners, return_index=True)[1])
    )
    yield {
        "owners": windows.owners,
        "signature": windows.signatures,
        "wording": windows.wordings,
    }


def _merge_shared_windows(
    texts: list[bytes], rows: pa.RecordBatch, settings: MatchSettings
) -> Iterator[dict]:
    """Merge each text's shared windows as intervals. Yield the exact duplicates, then the remaining candidates."""
    words = split_words(texts)
    doc_ids = rows["doc_id"].to_numpy()
    word_offsets = np.searchsorted(words.starts, words.text_starts)
    windows, source_ids = _filter_shared_windows(
        compute_text_windows(words, settings), rows["listed"], doc_ids
    )

    coverage = np.zeros(words.owners.size + 1, np.int64)
    for hash_index in range(settings.hashes):
        hash_mask = windows.functions == hash_index
        start_counts, end_counts = (
            np.bincount(bounds[hash_mask], minlength=coverage.size)
            for bounds in (windows.starts, windows.ends)
        )
        coverage += np.cumsum(start_counts - end_counts) > 0
    prefix_sums = np.append(0, np.cumsum(coverage >= settings.min_shared))
    is_candidate = prefix_sums[windows.ends] > prefix_sums[windows.starts]
    is_exact = source_ids < doc_ids[windows.owners]

    is_duplicate = is_candidate & is_exact
    starts, ends, source_ids = _merged(
        windows.lows[is_duplicate],
        windows.highs[is_duplicate],
        source_ids[is_duplicate],
    )
    doc_indices = words.owners[starts]
    yield {
        "owners": doc_indices,
        "starts": pa.ListArray.from_arrays(
            np.arange(starts.size + 1), starts - word_offsets[doc_indices]
        ),
        "matched": pa.array(
            [np.packbits(np.ones(size, bool)).tobytes() for size in ends - starts],
            pa.binary(),
        ),
        "source_id": source_ids,
        "signature": pa.nulls(starts.size, pa.int64()),
        "skipped": pa.nulls(starts.size, pa.int64()),
        "words": pa.nulls(starts.size, pa.binary()),
    }

    # Prefix filtering: passages that match under enough hash functions match under one of the first few, so those suffice.
    windows = windows.take(
        is_candidate
        & ~is_exact
        & (windows.functions <= settings.hashes - settings.min_shared)
    )
    windows = windows.take(np.argsort(windows.wordings + windows.owners, kind="stable"))
    group_starts = np.unique(windows.wordings + windows.owners, return_index=True)[1]
    origins = windows.centres - settings.width + 1
    distinct_windows = windows.take(group_starts)
    word_counts = (
        distinct_windows.highs - distinct_windows.lows + settings.shingle_words - 1
    )
    yield {
        "owners": distinct_windows.owners,
        "starts": pa.ListArray.from_arrays(
            np.append(group_starts, origins.size),
            origins - word_offsets[windows.owners],
        ),
        "matched": _pack_bitmasks(
            np.zeros((group_starts.size, 2 * settings.width - 1), bool)
        ),
        "source_id": pa.nulls(group_starts.size, pa.int64()),
        "signature": distinct_windows.signatures,
        "skipped": distinct_windows.lows - origins[group_starts],
        "words": to_binary_array(
            compute_word_codes(words)[
                concat_ranges(distinct_windows.lows, word_counts)
            ],
            np.append(0, np.cumsum(word_counts)),
        ),
    }


def _filter_shared_windows(
    windows: Windows, shared_by_doc: pa.ListArray, doc_ids: np.ndarray
) -> tuple[Windows, np.ndarray]:
    """Return the windows whose ``wording`` is in their document's list, and their source ids.

    The source is the first document with that wording, and defaults to the window's own document.
    """
    entries = shared_by_doc.flatten()
    doc_indices = np.repeat(
        np.arange(len(shared_by_doc)), shared_by_doc.value_lengths()
    )
    source_ids = (
        entries.field("source_id").fill_null(pa.array(doc_ids[doc_indices])).to_numpy()
    )
    keys, first_indices = np.unique(
        entries.field("wording").to_numpy() + doc_indices, return_index=True
    )
    positions = np.searchsorted(keys[:-1], windows.wordings + windows.owners)
    is_shared = keys[positions] == windows.wordings + windows.owners
    return windows.take(is_shared), source_ids[first_indices[positions[is_shared]]]


def _assign_blocks(candidates: DataFrame) -> DataFrame:
    """Add the number of ``blocks`` per signature, each candidate's ``block``, and ``tile``, a hash of signature and block."""
    block_counts = candidates.groupBy("signature").agg(
        ceil(count("*") / _TILE_WINDOWS).alias("blocks")
    )
    df = join_lookup(
        candidates,
        block_counts.filter("blocks > 1"),
        ["signature"],
        spread_by=["doc_id"],
    )
    df = df.fillna({"blocks": 1}).withColumn(
        "block", pmod(xxhash64("doc_id", "words"), "blocks")
    )
    return df.withColumn("tile", xxhash64("signature", "block"))


def _filter_by_shingle_overlap(skewed: DataFrame, settings: MatchSettings) -> DataFrame:
    """Keep candidates with a passage that shares enough shingles with others of the same signature, in any block.

    Each block range-partitions its distinct shingles by hash, with as many ranges as there are blocks, and gets back
    those that also occur in another block.
    """

    def partition_shingles(block: pa.Table) -> pa.Table:
        contexts = build_contexts(_to_record_batch(block), settings)
        partition_ids = np.arange(block["blocks"][0].as_py(), dtype=np.uint64)
        shingles = np.unique(contexts.shingles[contexts.filled], return_counts=True)[0]
        offsets = np.append(
            np.searchsorted(
                shingles, partition_ids * np.uint64(2**64 // partition_ids.size)
            ),
            shingles.size,
        )
        keys = (
            block.select(["signature", "tile"])
            .take(np.zeros_like(partition_ids))
            .append_column("part", [partition_ids.view("i8")])
        )
        return keys.append_column(
            "shingles", to_binary_array(shingles, offsets)
        ).filter(np.diff(offsets) > 0)

    def find_shared_shingles(partition: pa.Table) -> pa.Table:
        data, offsets = get_binary_buffers(partition["shingles"].combine_chunks())
        is_shared = _is_duplicate(data.view(np.uint64))
        shared_shingles = to_binary_array(
            data.view(np.uint64)[is_shared],
            np.append(0, np.cumsum(is_shared))[offsets // 8],
        )
        return pa.table({"tile": partition["tile"], "shingles": shared_shingles})

    def filter_block(block: pa.Table, shared_shingles: pa.Table) -> pa.Table:
        contexts = build_contexts(_to_record_batch(block), settings)
        other_shingles = get_binary_buffers(
            shared_shingles["shingles"].combine_chunks()
        )[0].view(np.uint64)
        is_shared = contexts.filled.copy()
        block_shingles = contexts.shingles[contexts.filled]
        is_shared[contexts.filled] = _is_duplicate(
            np.append(block_shingles, other_shingles)
        )[: block_shingles.size]
        return block.drop_columns(["blocks", "block", "tile"]).filter(
            has_enough_shingles(is_shared, settings).any(axis=1)
        )

    shingle_partitions = skewed.groupBy("tile").applyInArrow(
        partition_shingles, "signature long, tile long, part long, shingles binary"
    )
    shared_shingles = shingle_partitions.groupBy("signature", "part").applyInArrow(
        find_shared_shingles, "tile long, shingles binary"
    )
    return (
        skewed.groupBy("tile")
        .cogroup(shared_shingles.groupBy("tile"))
        .applyInArrow(filter_block, _CANDIDATES_SCHEMA)
    )


def _compared(candidates: DataFrame, settings: MatchSettings) -> DataFrame:
    """Compare the candidates within each ``tile``.

    Returns those whose ``matched`` range was extended, with their source, and all whose signature has multiple blocks.
    """

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[offset : offset + _BATCH_ROWS]
            for batch in batches
            for offset in range(0, len(batch), _BATCH_ROWS)
        )
        return (
            _compare_tiles(tiles, settings)
            for tiles in rebatch_by_group(slices, "tile")
        )

    sorted_candidates = candidates.repartition("tile").sortWithinPartitions(
        "tile", "doc_id", "words"
    )
    return sorted_candidates.mapInArrow(compare_batches, candidates.schema.toNullable())


def _compare_tiles(tiles: pa.RecordBatch, settings: MatchSettings) -> pa.RecordBatch:
    contexts = build_contexts(tiles, settings)
    bitmasks = get_binary_buffers(tiles["matched"])[0].reshape(len(tiles), -1)
    matched = np.unpackbits(bitmasks, axis=1, count=contexts.filled.shape[1]).view(bool)
    source_rows = extend_matches(contexts, matched, settings)
    updated_cols = {
        "matched": _pack_bitmasks(matched),
        "source_id": pa.array(contexts.doc_ids[source_rows], mask=source_rows < 0),
    }
    keep_mask = (source_rows >= 0) | (tiles["blocks"].to_numpy() > 1)
    return pa.record_batch(
        dict(zip(tiles.schema.names, tiles.columns)) | updated_cols
    ).filter(keep_mask)


def _merge_byte_spans(
    texts: list[bytes], doc_matches: pa.ListArray, settings: MatchSettings
) -> pa.ListArray:
    """Merge each text's matches, and return the spans of at least ``min_words`` with byte offsets."""
    words = split_words(texts)
    matches = doc_matches.flatten()
    word_offsets = np.searchsorted(words.starts, words.text_starts)
    data, offsets = get_binary_buffers(matches.field("matched"))
    set_bits = np.flatnonzero(np.unpackbits(data))
    match_offsets = np.searchsorted(set_bits, 8 * offsets)
    origins = (
        np.repeat(word_offsets[:-1], doc_matches.value_lengths())
        + matches.field("start").to_numpy()
    )
    positions = set_bits + np.repeat(origins - 8 * offsets[:-1], np.diff(match_offsets))

    intervals = (
        positions[match_offsets[:-1]],
        positions[match_offsets[1:] - 1] + settings.shingle_words,
    )
    starts, ends, source_ids = _merged(
        *intervals, matches.field("source_id").to_numpy()
    )
    starts, ends, source_ids = (
        values[ends - starts >= settings.min_words]
        for values in (starts, ends, source_ids)
    )
    prefix_sums = np.cumsum(
        np.bincount(positions + 1, minlength=words.owners.size + 1) > 0
    )
    num_shared = prefix_sums[ends] - prefix_sums[starts]
    num_shingles = ends - starts - settings.shingle_words + 1
    similarity = np.maximum(
        num_shared / (2 * num_shingles - num_shared),
        settings.enough / (2 * settings.width - settings.enough),
    )
    byte_offsets = (
        np.stack([words.starts[starts], words.ends[ends - 1]])
        - words.text_starts[words.owners[starts]]
    )
    spans = pa.StructArray.from_arrays(
        [*byte_offsets.astype(np.int32), source_ids, similarity],
        fields=list(_SPAN_TYPE),
    )
    return pa.ListArray.from_arrays(np.searchsorted(starts, word_offsets), spans)


def _merged(
    starts: np.ndarray, ends: np.ndarray, source_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping intervals. Each merged interval takes the source id of its longest input interval."""
    order = np.argsort(starts)
    starts = starts[order]
    ends = ends[order]
    source_ids = source_ids[order]
    running_max_end = np.append(0, np.maximum.accumulate(ends))
    is_group_start = starts >= running_max_end[:-1]
    group_starts = np.flatnonzero(is_group_start)
    longest = np.lexsort((source_ids, starts - ends, np.cumsum(is_group_start)))[
        group_starts
    ]
    return (
        starts[group_starts],
        running_max_end[np.append(group_starts, starts.size)[1:]],
        source_ids[longest],
    )


def _is_duplicate(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def _to_record_batch(rows: pa.Table) -> pa.RecordBatch:
    return pa.concat_batches(rows.to_batches())


def _pack_bitmasks(masks: np.ndarray) -> pa.BinaryArray:
    packed = np.packbits(masks, axis=1)
    return to_binary_array(packed.ravel(), np.arange(len(packed) + 1) * packed.shape[1])
