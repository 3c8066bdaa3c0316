"""Tests for the speed study and the distance table it shares with other jobs."""

import math
import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.awkward import awkward_tables
from tests.support.compare import assert_same_rows, collect_as_dicts
from tests.support.faults import stop_while_writing
from tests.support.tables import (
    make_response_body,
    make_route_response,
    make_station,
    make_trip,
    write_tables,
)
from tripstats.catalog import JOBS
from tripstats.plans.distance_table import DistanceTable
from tripstats.plans.ingest import route_distance_ingest
from tripstats.plans.inputs import load_road_distances
from tripstats.plans.speed_study import speed_study_run
from tripstats.storage.table import StoredTable

INVALID_COORDINATE_STATIONS = [
    make_station(5, lat=None),
    make_station(6, lat=math.nan),
    make_station(7, lon=-math.inf),
]
# All trips start at station 1 and take ten minutes. The routing service returns 2 km to station 2 and 0 m to station 4.
TRIPS = [
    *(
        make_trip(i, dest=make_station(dest_id))
        for i, dest_id in enumerate([1, 2, 2, 3, 3, 4])
    ),
    *(
        make_trip(10 + i, user_id=2, dest=dest)
        for i, dest in enumerate(INVALID_COORDINATE_STATIONS)
    ),
    make_trip(20, user_id=3, dest=make_station(8)),
]
RESPONSES = [
    *[
        make_route_response(
            1, make_station(1), make_station(2), make_response_body(2000)
        )
    ]
    * 2,
    make_route_response(2, make_station(1), make_station(3), None),
    make_route_response(3, make_station(1), make_station(4), make_response_body(0)),
    make_route_response(
        4, make_station(1), INVALID_COORDINATE_STATIONS[1], make_response_body(500)
    ),
]
EXPECTED_SPEEDS = {
    1: pytest.approx((1, 5, 3, 2, 0, 4, 8.0, 9.0)),
    2: (2, 3, 0, 0, 3, 0, None, None),
    3: pytest.approx((3, 1, 0, 1, 0, 1, 6.0, 6.0)),
}
DISTANCE_DEPENDENT_JOBS = (
    "trip_speeds",
    "rider_mean_speed",
    "speed_by_gender_and_age",
    "pending_route_requests",
    "slow_trip_model",
    "gender_speed_bootstrap",
    "stream_rider_speed",
)


@pytest.fixture
def data(tmp_path):
    return write_tables(tmp_path / "in", trips=TRIPS, route_responses=RESPONSES)


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def one_kilometre(tmp_path):
    """Provide a fake distance function that returns 1 km and writes a marker file for each requested pair."""

    def fake_distance(pairs):
        for latitude in pairs["dest_lat"]:
            (tmp_path / f"asked {latitude} {uuid.uuid4()}").touch()
        return [1000] * len(pairs)

    return fake_distance


def get_requested_stations(tmp_path):
    station_id_by_lat = {
        make_station(station_id)["lat"]: station_id for station_id in range(9)
    }
    return sorted(
        station_id_by_lat[float(path.name.split()[1])]
        for path in tmp_path.glob("asked *")
    )


def test_resolves_missing_pairs_once_for_selected_riders_only(
    spark, frame, tmp_path, data, store, one_kilometre
):
    with stop_while_writing(f"{store}/rider_speeds"):
        speed_study_run(spark, data, store, [1], one_kilometre)
    assert get_requested_stations(tmp_path) == [3]
    riders_df = frame([(1,), (1,), (2,), (99,), (None,)], "user_id long")
    assert sorted(
        speed_study_run(spark, data, store, riders_df, one_kilometre).collect()
    ) == [EXPECTED_SPEEDS[1], EXPECTED_SPEEDS[2]]
    assert get_requested_stations(tmp_path) == [3]
    assert sorted(
        speed_study_run(spark, data, store, distance=one_kilometre).collect()
    ) == list(EXPECTED_SPEEDS.values())
    assert get_requested_stations(tmp_path) == [3, 8]
    source_counts_df = (
        StoredTable(spark, f"{store}/trip_speeds").read().groupBy("source").count()
    )
    assert dict(source_counts_df.collect()) == {"road": 3, "resolved": 3, None: 3}


def test_later_route_response_overrides_resolved_distance(
    spark, tmp_path, data, store, one_kilometre
):
    speed_study_run(spark, data, store, distance=one_kilometre)
    later_batch = write_tables(
        tmp_path / "later",
        route_responses=[
            make_route_response(
                9, make_station(1), make_station(3), make_response_body(0)
            )
        ],
    )
    assert sorted(
        row.response_id
        for row in route_distance_ingest(spark, later_batch, store).collect()
    ) == [1, 3, 4, 9]
    trips_only_data = write_tables(tmp_path / "trips", trips=TRIPS)
    rerun_df = speed_study_run(
        spark,
        trips_only_data,
        distance=one_kilometre,
        distances_dir=f"{store}/route_distances",
    )
    assert sorted(rerun_df.collect()) == [
        pytest.approx((1, 5, 5, 0, 0, 2, 12.0, 12.0)),
        EXPECTED_SPEEDS[2],
        EXPECTED_SPEEDS[3],
    ]
    assert get_requested_stations(tmp_path) == [3, 8]


def test_fills_missing_distances_in_response_only_table(
    spark, data, store, one_kilometre
):
    StoredTable(spark, store).replace(load_road_distances(spark, data))
    speeds_df = speed_study_run(
        spark, data, distance=one_kilometre, distances_dir=store
    )
    assert sorted(speeds_df.collect()) == list(EXPECTED_SPEEDS.values())


def test_jobs_return_same_results_using_only_stored_distances(
    spark, tmp_path, folder_of, outcomes, store
):
    route_distance_ingest(spark, folder_of("awkward"), store)
    data = write_tables(tmp_path / "in", **awkward_tables() | {"route_responses": []})

    def check_job(job):
        rows = collect_as_dicts(
            JOBS[job](spark, data, distances_dir=f"{store}/route_distances")
        )
        assert_same_rows(rows, outcomes(job, "awkward").table.to_pylist())

    with ThreadPoolExecutor(len(DISTANCE_DEPENDENT_JOBS)) as pool:
        list(pool.map(check_job, DISTANCE_DEPENDENT_JOBS))


def test_missing_distance_table_raises_file_not_found(spark, store):
    with pytest.raises(FileNotFoundError, match="no finished distance table"):
        DistanceTable.existing(spark, store)
