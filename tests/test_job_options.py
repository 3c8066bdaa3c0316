"""Tests for jobs with non-default options and for code paths that only large inputs trigger."""

import math
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pytest import approx

from tests.support import textbook
from tests.support.compare import assert_same_rows, collect_as_dicts
from tripstats.catalog import JOBS
from tripstats.storage.table import StoredTable

GET_ROUTE_KEY = itemgetter("origin_id", "dest_id")


@pytest.mark.parametrize("name", ["trips_with_age_band", "speed_by_gender_and_age"])
def test_salted_joins_do_not_change_job_output(spark, folder_of, outcomes, name):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    result_df = JOBS[name](session, folder_of("awkward"))
    assert "_salt" in result_df._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(
        collect_as_dicts(result_df), outcomes(name, "awkward").table.to_pylist()
    )


def test_sharded_network_bootstrap_one_sided_interval(spark, folder_of, sql_on):
    rows = sql_on(
        folder_of("sf0.01"),
        "SELECT age, seconds FROM aged_trips WHERE seconds IS NOT NULL ORDER BY ALL",
    )
    pairs = [tuple(row.values()) for row in rows]
    assert len(set(pairs)) > 3 * 4096
    actual = JOBS["network_bootstrap_interval"](
        spark, folder_of("sf0.01"), alternative="greater", confidence=0.8
    ).first()
    reference = np.concatenate(
        [
            textbook.reference_bootstrap_correlations(pairs, 50, seed)
            for seed in range(20)
        ]
    )
    assert (actual.n, actual.correlation) == (
        len(pairs),
        approx(np.corrcoef(np.transpose(pairs))[0, 1]),
    )
    assert (
        np.quantile(reference, 0.14) < actual.ci_low < np.quantile(reference, 0.26)
        and actual.ci_high == math.inf
    )


def test_trip_sample_has_exact_size_and_is_uniform_and_reproducible(
    spark, folder_of, sql_on
):
    trip_ids = [
        row["trip_id"]
        for row in sql_on(folder_of("sf0.001"), "SELECT trip_id FROM trips ORDER BY 1")
    ]
    sample, same_seed_sample, other_seed_sample = (
        {
            row.trip_id
            for row in JOBS["trip_sample"](
                spark, folder_of("sf0.001"), 500, seed
            ).collect()
        }
        for seed in (0, 0, 1)
    )
    assert (
        len(sample) == 500
        and sample == same_seed_sample != other_seed_sample
        and sample < set(trip_ids)
    )
    assert len(sample & set(trip_ids[: len(trip_ids) // 2])) == approx(250, abs=40)


def test_one_sided_welch_intervals(spark, folder_of, sql_on):
    data_dir = folder_of("awkward")
    minutes_by_gender = textbook.group_values(
        sql_on(
            data_dir,
            "SELECT gender, minutes FROM parsed_trips WHERE minutes IS NOT NULL",
        ),
        ["gender"],
        itemgetter("minutes"),
    )
    expected = textbook.welch_t_test(
        minutes_by_gender["M",], minutes_by_gender["F",], tail=0.01
    )
    actual = JOBS["gender_duration_test"](spark, data_dir, "greater", 0.99).first()
    assert (actual.p_value, actual.ci_low, actual.ci_high) == approx(
        (expected["p_greater"], expected["ci_low"], math.inf)
    )

    two_sided_rows = collect_as_dicts(
        JOBS["station_before_after_test"](spark, data_dir, confidence=0.9)
    )
    assert_same_rows(
        collect_as_dicts(
            JOBS["station_before_after_test"](spark, data_dir, alternative="greater")
        ),
        [
            row if row["ci_high"] is None else row | {"ci_high": math.inf}
            for row in two_sided_rows
        ],
    )


def test_bootstrap_accepts_custom_spark_aggregate(spark, folder_of, sql_on):
    def weighted_mean_minutes(weight):
        return F.sum(weight * col("minutes")) / F.sum(weight)

    data_dir = folder_of("sf0.001")
    (expected,) = sql_on(
        data_dir,
        "SELECT avg(minutes) AS mean, stddev(minutes) / sqrt(count(minutes)) AS error FROM parsed_trips",
    )
    actual = JOBS["bootstrap_custom_statistic"](
        spark, data_dir, by=(), aggregate=weighted_mean_minutes
    ).first()
    assert actual.estimate == approx(expected["mean"])
    assert actual.ci_high - actual.ci_low == approx(
        2 * 1.96 * expected["error"], rel=0.15
    )


def test_route_study_stores_full_job_output_for_selected_routes_only(
    spark, folder_of, outcomes, tmp_path
):
    job_names = (
        "route_slow_share_test",
        "route_power_curve",
        "route_bootstrap_replicates",
        "route_bootstrap_interval",
    )
    full_results = {
        name: outcomes(name, "awkward").table.to_pylist() for name in job_names
    }
    default_rows = collect_as_dicts(
        JOBS["route_study_run"](spark, folder_of("awkward"), str(tmp_path))
    )
    top_routes = outcomes("station_top_destinations", "awkward").table.to_pylist()
    assert sorted(map(GET_ROUTE_KEY, default_rows)) == sorted(
        GET_ROUTE_KEY(row) for row in top_routes if row["dest_rank"] == 1
    )

    interval = full_results["route_bootstrap_interval"][0]
    route = GET_ROUTE_KEY(interval)
    study_df = JOBS["route_study_run"](
        spark, folder_of("awkward"), str(tmp_path), [route, route, (-5, -5)]
    )
    (test_row,) = (
        row
        for row in full_results["route_slow_share_test"]
        if GET_ROUTE_KEY(row) == route
    )
    assert sorted(study_df.collect(), key=lambda row: row.curve_points) == [
        (-5, -5, None, None, None, 0, None, None, None, None, None),
        (
            *route,
            test_row["n"],
            test_row["slow_trips"],
            approx(test_row["p_value"]),
            151,
            *list(interval.values())[2:],
        ),
    ]
    for name, rows in full_results.items():
        stored_rows = collect_as_dicts(StoredTable(spark, f"{tmp_path}/{name}").read())
        assert_same_rows(
            stored_rows, [row for row in rows if GET_ROUTE_KEY(row) == route]
        )
