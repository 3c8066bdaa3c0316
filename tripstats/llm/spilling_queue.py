"""A task-local priority queue that spills to disk to keep memory usage bounded."""

import heapq
import os
import tempfile
from collections.abc import Iterator
from typing import IO

import numpy as np

Entry = tuple[int, ...]

_ENTRIES_PER_READ = 512


class SpillingQueue:
    """A min-priority queue of equal-length int64 tuples that spills a sorted run whenever ``capacity`` are in memory.

    Runs are stored in an anonymous temporary file in Spark's local directory, which is deleted when the ``with`` block
    or the process exits. No other task reads it, so a task retry rebuilds everything after an executor is lost.
    """

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._recent: list[Entry] = []
        self._runs: list[tuple[Entry, int, Iterator[Entry]]] = []
        self._file: IO[bytes] | None = None

    def __enter__(self) -> "SpillingQueue":
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self._file:
            self._file.close()

    def push(self, entry: Entry) -> None:
        """Add an entry. Duplicates are kept."""
        heapq.heappush(self._recent, entry)
        if len(self._recent) >= self._capacity:
            self._spill()

    def pop_through(self, key: Entry) -> Iterator[Entry]:
        """Remove and yield the entries whose prefix is less than or equal to ``key``."""
        while self._recent and self._recent[0][: len(key)] <= key:
            yield heapq.heappop(self._recent)
        while self._runs and self._runs[0][0][: len(key)] <= key:
            entry, start, remaining = heapq.heappop(self._runs)
            self._queue_run(start, remaining)
            yield entry

    def _spill(self) -> None:
        if not self._file:
            self._file = tempfile.TemporaryFile(
                dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
            )
        run, self._recent = np.array(sorted(self._recent), np.int64), []
        start = self._file.seek(0, os.SEEK_END)
        self._file.write(run.tobytes())
        self._queue_run(start, self._read_run(start, start + run.nbytes, run.shape[1]))

    def _queue_run(self, start: int, entries: Iterator[Entry]) -> None:
        if (head := next(entries, None)) is not None:
            heapq.heappush(self._runs, (head, start, entries))

    def _read_run(self, start: int, end: int, num_fields: int) -> Iterator[Entry]:
        block_bytes = 8 * num_fields * _ENTRIES_PER_READ
        for offset in range(start, end, block_bytes):
            self._file.seek(offset)
            block = np.frombuffer(
                self._file.read(min(block_bytes, end - offset)), np.int64
            )
            yield from map(tuple, block.reshape(-1, num_fields).tolist())
