"""Fault injection helpers that fail a job while it commits a write."""

from collections import Counter
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from tripstats.storage.files import create_marker


@contextmanager
def failing_writes(prefix, after=0, finished=False):
    """Allow ``after`` successful writes per table under ``prefix``, then fail later ones once their data is written.

    If ``finished`` is true, fail just after the commit marker is created instead of just before.
    """
    write_counts = Counter()

    def create_marker_with_fault(spark, marker_path):
        marker_dir = marker_path.rpartition("/")[0]
        write_counts[marker_dir] += 1
        should_fail = (
            marker_path.startswith(prefix) and write_counts[marker_dir] > after
        )
        if finished or not should_fail:
            create_marker(spark, marker_path)
        if should_fail:
            raise OSError("simulated stop")

    with patch("tripstats.storage.table.create_marker", create_marker_with_fault):
        yield


@contextmanager
def stop_while_writing(table_path, after=0, finished=False):
    """Apply ``failing_writes`` to this table and assert that the block raises the injected failure."""
    with failing_writes(f"{table_path}/_finished/", after, finished), pytest.raises(
        Exception, match="simulated stop"
    ):
        yield
