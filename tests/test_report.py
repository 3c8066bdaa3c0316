"""Tests that the full report validates its input first and resumes without recomputing completed results."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_same_rows, collect_as_dicts
from tests.support.faults import stop_while_writing
from tests.support.tables import add_parquet_file, make_trip, write_tables
from tripstats.plans import report
from tripstats.storage.table import StoredTable


def list_completion_markers(store):
    return set(Path(store).glob("*/_finished/0*"))


def test_interrupted_run_resumes_with_same_results(
    spark, tmp_path, folder_of, outcomes
):
    data, store = folder_of("awkward"), str(tmp_path)
    with stop_while_writing(f"{store}/duration_histogram"):
        report.full_report_run(spark, data, store)
    initial_markers = list_completion_markers(store)
    assert (
        initial_markers
        and not StoredTable(spark, f"{store}/duration_histogram").exists()
    )

    counts = dict(report.full_report_run(spark, data, store).collect())
    assert len(counts) == len(
        list_completion_markers(store)
    ) == 18 and initial_markers < list_completion_markers(store)
    for name in counts:
        expected = outcomes(name, "awkward").table.to_pylist()
        assert counts[name] == len(expected)
        assert_same_rows(
            collect_as_dicts(StoredTable(spark, f"{store}/{name}").read()), expected
        )


def test_recomputes_results_when_input_changes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        report, "RESULTS", {"clean_trips": report.RESULTS["clean_trips"]}
    )
    data = write_tables(tmp_path / "in")
    store = str(tmp_path / "store")
    assert report.full_report_run(spark, data, store).collect() == [("clean_trips", 0)]
    add_parquet_file(data, "trips", [make_trip(1)], "part-1")
    assert report.full_report_run(spark, data, store).collect() == [("clean_trips", 1)]


def test_invalid_input_fails_before_any_write(spark, tmp_path):
    data = tmp_path / "in"
    for table in ("trips", "registrations", "station_fixes", "route_responses"):
        add_parquet_file(data, table, [])
    trips_path = data / "trips.parquet" / "part-0.parquet"
    pq.write_table(pq.read_table(trips_path).drop_columns("end_ts"), trips_path)
    with pytest.raises(
        ValueError, match="trips.end_ts is missing; table holiday_feeds is missing"
    ):
        report.full_report_run(spark, str(data), str(tmp_path / "store"))
    assert not (tmp_path / "store").exists()
