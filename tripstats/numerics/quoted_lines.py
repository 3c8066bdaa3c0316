"""Reassembly of multiline CSV records within one batch, which may begin and end inside a quoted field."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def join_batches(
    batches: Iterator[pa.RecordBatch], max_lines: int
) -> Iterator[pa.RecordBatch]:
    """Yield each batch with every unambiguous record merged into one row. Never merges across files or splits."""
    for batch in filter(len, batches):
        file_names = batch["file_name"]
        splits = batch["split"]
        lines = batch["line_text"]
        is_boundary = pc.or_(
            pc.not_equal(file_names[1:], file_names[:-1]),
            pc.not_equal(splits[1:], splits[:-1]),
        )
        bounds = pairwise([0, *np.flatnonzero(is_boundary) + 1, len(batch)])
        flags = np.stack(
            [np.asarray(batch[name]) for name in ("mark", "opens", "closes")]
        )
        is_continuation, pending = np.hstack(
            [find_records(*flags[:, start:end], max_lines) for start, end in bounds]
        )

        offsets = np.append(np.flatnonzero(~is_continuation), len(batch)).astype(
            np.int32
        )
        starts = offsets[:-1]
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, lines), pa.scalar("\n", lines.type)
        )
        metadata = {
            name: batch[name].take(starts) for name in ("file_name", "split", "serial")
        }
        yield pa.record_batch(
            {
                **metadata,
                "line_text": joined,
                "lines": np.diff(offsets),
                "pending": pending[starts],
            }
        )


def find_records(
    is_marker: np.ndarray, opens: np.ndarray, closes: np.ndarray, max_lines: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the continuation lines and the unresolved lines, for consecutive lines from anywhere in a file.

    A marker is a line that can't lie entirely inside a quoted field. If it both opens and closes a quote, it toggles
    the quote state; otherwise it sets the state.
    """
    markers = np.flatnonzero(is_marker)
    opens = opens[markers]
    closes = closes[markers]
    marker_idx = np.arange(len(markers))
    last_set_idx = np.maximum.accumulate(np.where(opens & closes, -1, marker_idx))
    is_open = opens[last_set_idx] ^ ((marker_idx - last_set_idx) % 2 == 1)
    closed_idx = np.flatnonzero((last_set_idx >= 0) & ~is_open)

    # Segment n runs from the line after marker n - 1 through marker n. An oversized segment can't be part of a record.
    segment_sizes = np.diff(markers, prepend=-1, append=len(is_marker) - 1)
    within_limit = segment_sizes < max_lines
    # No quote is open at either end of the resolved segments, so the remaining lines parse the same without them.
    is_resolved = np.zeros(len(segment_sizes), bool)
    if len(closed_idx):
        is_resolved[closed_idx[0] + 1 : closed_idx[-1] + 1] = True
    ends_record = np.zeros(len(segment_sizes), bool)
    ends_record[1:-1] = is_open[:-1] & closes[1:]
    is_continuation = np.repeat(is_resolved & within_limit & ends_record, segment_sizes)
    return is_continuation, np.repeat(~is_resolved, segment_sizes) & (
        is_marker | np.repeat(within_limit, segment_sizes)
    )
