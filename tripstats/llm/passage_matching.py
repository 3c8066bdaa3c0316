"""Verify, within a task, which passages of a tile's windows duplicate those of an earlier document in the same tile.

The contexts of a tile's windows are aligned in a grid with their common min-hash in the centre column. A shingle
matches if the other context has it in the same or an adjacent column, which tolerates one inserted or deleted word.
The rows that contain a shingle (its holders) are stored as a bitset, so each vectorized step compares every window
with 64 others.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tripstats.llm.arrays import (
    get_binary_buffers,
    find_group_starts,
    mix64,
    concat_ranges,
)
from tripstats.llm.compact_windows import (
    WORD_CODE_DTYPE,
    MatchSettings,
    find_compact_windows,
    hash_shingles,
)

_HOLDER_BATCH_SIZE = 64
_WINDOW_BATCH_SIZE = 1024
_ALL_ONES_MASK = ~np.uint64(0)


class Contexts(NamedTuple):
    """Window contexts sorted by tile and document. ``filled`` masks each row's shingle columns, ``[lows, highs)``."""

    tiles: np.ndarray
    doc_ids: np.ndarray
    shingles: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    filled: np.ndarray


def build_contexts(batch: pa.RecordBatch, settings: MatchSettings) -> Contexts:
    """Build the shingle grid from the candidates' ``words``, offsetting each row by its ``skipped`` columns."""
    data, offsets = get_binary_buffers(batch["words"])
    word_offsets = offsets // WORD_CODE_DTYPE.itemsize
    columns = np.arange(2 * settings.width - 1)
    lows = batch["skipped"].to_numpy()
    counts = np.diff(word_offsets) - settings.shingle_words + 1
    filled = (lows[:, None] <= columns) & (columns < (lows + counts)[:, None])
    grid = np.zeros(filled.shape, np.uint64)
    grid[filled] = hash_shingles(data.view(WORD_CODE_DTYPE), settings)[
        concat_ranges(word_offsets[:-1], counts)
    ]
    return Contexts(
        batch["tile"].to_numpy(),
        batch["doc_id"].to_numpy(),
        grid,
        lows,
        lows + counts,
        filled,
    )


def has_enough_shingles(is_shared: np.ndarray, settings: MatchSettings) -> np.ndarray:
    """Return, per row and passage start column, whether enough shingles are shared to meet the similarity threshold."""
    prefix_sums = np.pad(is_shared.cumsum(axis=1, dtype=np.int32), ((0, 0), (1, 0)))
    return (
        prefix_sums[:, settings.width :] - prefix_sums[:, : settings.width]
        >= settings.enough
    )


def extend_matches(
    contexts: Contexts, matched: np.ndarray, settings: MatchSettings
) -> np.ndarray:
    """Update ``matched`` in place with the shared shingles of verified passages that extend a row's matched range.

    Returns, for each row, the index of the first row that extended its range, or -1. Earlier rows are compared in
    order until none could extend it further.
    """
    rows = np.arange(len(contexts.tiles))
    filled = contexts.filled
    tile_starts = find_group_starts(contexts.tiles)
    earlier_end = np.maximum(tile_starts, find_group_starts(contexts.doc_ids))
    cell_ids, prev_ids, next_ids = _assign_cell_ids(contexts)

    # The union of all earlier rows is an upper bound on any single match. This prunes most windows around a common line.
    earliest_row = np.full(prev_ids.size, rows.size, np.int32)
    np.minimum.at(
        earliest_row,
        cell_ids[filled],
        np.repeat(rows.astype(np.int32), contexts.highs - contexts.lows),
    )
    seen_earlier = (
        np.minimum.reduce(
            [earliest_row, earliest_row[prev_ids], earliest_row[next_ids]]
        )[cell_ids]
        < earlier_end[:, None]
    )
    is_feasible = (
        has_enough_shingles(seen_earlier, settings)
        & filled[:, : settings.width]
        & filled[:, settings.width - 1 :]
    )
    matchable = seen_earlier & _union_covering_passages(is_feasible)
    active_rows = rows[_extends_beyond(matchable, matched)]
    min_hash_masks = np.zeros((settings.hashes, *filled.shape), bool)
    min_hash_masks[:, active_rows] = _mark_min_hash_columns(
        contexts, active_rows, settings
    )

    batch_ids, bit_positions = np.divmod(rows - tile_starts, _HOLDER_BATCH_SIZE)
    bitsets = np.zeros(prev_ids.size, np.uint64)
    source_rows = np.full(rows.size, -1)
    batch_id = 0
    while active_rows.size:
        batch_cells = cell_ids[batch_ids == batch_id].ravel()
        np.add.at(
            bitsets,
            batch_cells,
            np.repeat(
                np.uint64(1) << bit_positions[batch_ids == batch_id].astype(np.uint64),
                filled.shape[1],
            ),
        )
        bitsets[0] = 0
        batch_starts = tile_starts + batch_id * _HOLDER_BATCH_SIZE
        for query_rows in np.split(
            active_rows, range(_WINDOW_BATCH_SIZE, active_rows.size, _WINDOW_BATCH_SIZE)
        ):
            query_cells = cell_ids[query_rows]
            earlier_mask = ~(
                _ALL_ONES_MASK
                << np.minimum(
                    earlier_end[query_rows] - batch_starts[query_rows], 64
                ).astype(np.uint64)
            )
            same_or_next, same_or_prev = (
                bitsets[query_cells] | bitsets[adjacent_ids[query_cells]]
                for adjacent_ids in (next_ids, prev_ids)
            )
            match_bits = _verify_matches(
                same_or_next,
                same_or_prev,
                earlier_mask,
                is_feasible[query_rows],
                min_hash_masks[:, query_rows],
                settings,
            )
            is_extended = _extends_beyond(match_bits != 0, matched[query_rows])
            query_rows = query_rows[is_extended]
            match_bits = match_bits[is_extended]
            centre_bits = match_bits[:, settings.width - 1]
            first_match = batch_starts[query_rows] + np.bitwise_count(
                ~centre_bits & (centre_bits - np.uint64(1))
            )
            source_rows[query_rows] = np.where(
                source_rows[query_rows] < 0, first_match, source_rows[query_rows]
            )
            matched[query_rows] |= match_bits != 0
        bitsets[batch_cells], batch_id = 0, batch_id + 1
        active_rows = active_rows[
            earlier_end[active_rows] > batch_starts[active_rows] + _HOLDER_BATCH_SIZE
        ]
        active_rows = active_rows[
            _extends_beyond(matchable[active_rows], matched[active_rows])
        ]
    return source_rows


def _assign_cell_ids(contexts: Contexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign a one-based id to each distinct (tile, shingle, column).

    Returns the grid of ids, and lookups from an id to the same shingle's id in the previous and in the next column.
    """
    filled = contexts.filled
    salts = mix64(contexts.tiles.view(np.uint64))
    keys = (
        contexts.shingles + salts[:, None] + np.arange(filled.shape[1], dtype=np.uint64)
    )
    unique_keys, inverse = np.unique(keys[filled], return_inverse=True)
    cell_ids, (prev_ids, next_ids) = np.zeros(filled.shape, np.int32), np.zeros(
        (2, unique_keys.size + 1), np.int32
    )
    cell_ids[filled] = inverse + 1
    adjacent = np.flatnonzero(np.diff(unique_keys) == 1) + 1
    prev_ids[adjacent + 1], next_ids[adjacent] = adjacent, adjacent + 1
    return cell_ids, prev_ids, next_ids


def _mark_min_hash_columns(
    contexts: Contexts, rows: np.ndarray, settings: MatchSettings
) -> np.ndarray:
    """Return a mask of compact window centres, indexed by hash function, row and column."""
    shingles = contexts.shingles[rows]
    starts, ends = (
        np.arange(rows.size) * shingles.shape[1] + bounds[rows]
        for bounds in (contexts.lows, contexts.highs)
    )
    is_centre = np.zeros((settings.hashes, shingles.size), bool)
    for hash_index, multiplier in enumerate(settings.multipliers):
        is_centre[
            hash_index,
            find_compact_windows(
                shingles.ravel() * multiplier, starts, ends, settings.width
            )[1],
        ] = True
    return is_centre.reshape(settings.hashes, *shingles.shape)


def _verify_matches(
    same_or_next: np.ndarray,
    same_or_prev: np.ndarray,
    earlier_mask: np.ndarray,
    is_feasible: np.ndarray,
    min_hash_masks: np.ndarray,
    settings: MatchSettings,
) -> np.ndarray:
    """Return, per row and column, the bitset of rows that share the shingle within a sufficiently similar passage.

    ``same_or_next`` and ``same_or_prev`` are bitsets of the rows that have each shingle in the same column or in the
    next or previous one, respectively. Only rows in ``earlier_mask`` that contain the query row's min-hashes under
    enough hash functions are candidates.
    """
    shared_bits = same_or_next | same_or_prev
    centre = settings.width - 1
    max_mismatches = settings.width - settings.enough
    mismatch_masks = np.tile(
        earlier_mask, (settings.hashes - settings.min_shared + 1, 1)
    )
    for is_centre in min_hash_masks:
        mismatch_masks = _update_mismatch_masks(
            mismatch_masks, np.bitwise_or.reduce(shared_bits * is_centre, axis=1)
        )
    rows = np.flatnonzero(mismatch_masks[-1])
    candidates = np.tile(mismatch_masks[-1, rows], (max_mismatches + 1, 1))

    # A passage's first shingle must not match before the start of the other passage, nor its last one after the end.
    inner_bits = shared_bits[rows].T.copy()
    left_masks = _scan_mismatches_outward(
        candidates,
        inner_bits[:centre][::-1],
        same_or_next[rows].T[:centre][::-1].copy(),
    )
    right_masks = _scan_mismatches_outward(
        candidates, inner_bits[centre + 1 :], same_or_prev[rows].T[centre + 1 :].copy()
    )
    similar_bits = np.zeros(is_feasible.shape, np.uint64)
    similar_bits[rows] = np.bitwise_or.reduce(
        left_masks[::-1] & right_masks[:, ::-1], axis=1
    ).T
    return shared_bits & _union_covering_passages(similar_bits * is_feasible)


def _scan_mismatches_outward(
    masks: np.ndarray, inner_bits: np.ndarray, boundary_bits: np.ndarray
) -> np.ndarray:
    """Return bitsets of the rows with at most k mismatches, indexed by column count on one side of the centre and k."""
    masks_by_distance = [masks]
    for inner_column, boundary_column in zip(inner_bits, boundary_bits):
        masks_by_distance.append(_update_mismatch_masks(masks, boundary_column))
        masks = _update_mismatch_masks(masks, inner_column)
    return np.stack(masks_by_distance)


def _update_mismatch_masks(masks: np.ndarray, match_bits: np.ndarray) -> np.ndarray:
    """Return the bitsets of rows with at most 0, 1, ... mismatches after one more item, matched by ``match_bits``."""
    updated = masks & match_bits
    updated[1:] |= masks[:-1]
    return updated


def _union_covering_passages(passages: np.ndarray) -> np.ndarray:
    """Given values per row and passage start column, return the bitwise OR over the passages covering each column."""
    prefix_or, suffix_or = (
        np.bitwise_or.accumulate(side, axis=1)
        for side in (passages, passages[:, :0:-1])
    )
    return np.hstack([prefix_or, suffix_or[:, ::-1]])


def _extends_beyond(mask: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return, per row, whether ``mask`` is set anywhere outside the range spanned by the set values of ``reference``."""
    extends_left, extends_right = (
        mask[:, ::step].argmax(axis=1) < reference[:, ::step].argmax(axis=1)
        for step in (1, -1)
    )
    return mask.any(axis=1) & (extends_left | extends_right | ~reference.any(axis=1))
