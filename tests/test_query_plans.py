"""Check job query plans for column pruning, predicate pushdown and redundant computation."""

import re

import pytest

from tripstats.catalog import JOBS
from tripstats.plans.inputs import load_route_trips


def get_trip_scans(df, capsys):
    """Return the scan nodes for the trips table from the formatted query plan."""
    df.explain("formatted")
    return [
        node
        for node in capsys.readouterr().out.split("\n\n")
        if "trips.parquet" in node
    ]


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("weekday_interval_overlap", {"start_ts"}),
        ("gender_duration_test", {"gender", "duration_text"}),
        (
            "station_weekday_duration_tukey",
            {"start_ts", "origin_id", "origin_name", "duration_text"},
        ),
        (
            "route_slow_share_test",
            {"origin_id", "origin_name", "duration_text", "dest_id", "dest_name"},
        ),
        ("usage_per_registered_rider", {"user_id"}),
    ],
)
def test_trips_are_scanned_once_with_column_pruning(
    spark, folder_of, capsys, name, columns
):
    (scan,) = get_trip_scans(JOBS[name](spark, folder_of("awkward")), capsys)
    assert set(re.findall(r"(\w+):", scan.partition("ReadSchema:")[2])) == columns


def test_density_filter_does_not_duplicate_resampling(spark, folder_of, capsys):
    JOBS["route_bootstrap_density"](spark, folder_of("awkward")).filter(
        "density > 1"
    ).explain()
    assert capsys.readouterr().out.count("resample_group") == 1


def test_rider_filter_is_pushed_down_to_scan(spark, folder_of, capsys):
    (scan,) = get_trip_scans(
        JOBS["rider_mean_speed"](spark, folder_of("awkward")).filter("user_id = 7"),
        capsys,
    )
    assert "EqualTo(user_id,7)" in scan


@pytest.mark.parametrize(
    "name", ["route_bootstrap_interval", "route_bootstrap_histogram"]
)
def test_bootstrap_plan_has_one_python_udf_node_and_one_shuffle(
    spark, folder_of, capsys, name
):
    JOBS[name](spark, folder_of("awkward")).explain()
    plan = capsys.readouterr().out
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 1)


def test_route_filter_reads_and_stages_only_selected_route(
    spark, folder_of, outcomes, capsys
):
    expected = max(
        outcomes("route_bootstrap_interval", "awkward").table.to_pylist(),
        key=lambda row: row["n"],
    )
    routes = [(expected["origin_id"], expected["dest_id"])]
    (scan,) = get_trip_scans(
        load_route_trips(spark, folder_of("awkward"), routes), capsys
    )
    assert f"EqualTo(origin_id,{expected['origin_id']})" in scan
    result_df = JOBS["route_bootstrap_interval"](
        spark, folder_of("awkward"), routes=routes
    )
    assert result_df.toArrow().to_pylist() == [expected]
    assert spark.read.parquet(*result_df.inputFiles()).count() == expected["n"]
