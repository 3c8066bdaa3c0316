"""Check that bootstrap, sampling and sketch-based jobs match brute-force results within their stated error bounds."""

from collections import Counter
from operator import itemgetter

import numpy as np
import pytest
from pytest import approx

from tests.support.textbook import (
    ks_statistic,
    group_values,
    reference_bootstrap_correlations,
)

ROUTE_KEYS = ("origin_id", "dest_id")
REFERENCE_RESAMPLES = 5000


def parametrize_job(job):
    return pytest.mark.parametrize("job", [job])


@pytest.fixture
def varying_routes(sql):
    """Return the sorted (age, seconds) pairs for each route where neither column is constant."""
    trips = sql(
        "SELECT origin_id, dest_id, age, seconds FROM aged_trips WHERE origin_id + dest_id + seconds IS NOT NULL"
    )
    pairs_by_route = group_values(trips, ROUTE_KEYS, itemgetter("age", "seconds"))
    return {
        route: sorted(pairs)
        for route, pairs in pairs_by_route.items()
        if (np.ptp(pairs, axis=0) > 0).all()
    }


@pytest.fixture
def replicates(outcomes, dataset):
    """Return each route's sorted non-null replicates from the route_bootstrap_replicates job."""
    replicates_pdf = (
        outcomes("route_bootstrap_replicates", dataset).table.to_pandas().dropna()
    )
    return {
        route: np.sort(rows.to_numpy())
        for route, rows in replicates_pdf.groupby(list(ROUTE_KEYS))["statistic"]
    }


def is_plausible_interval(row, reference):
    low_min, low_max, high_min, high_max = np.nanquantile(
        reference, [0.01, 0.05, 0.95, 0.99]
    )
    return (
        low_min - 1e-9 <= row["ci_low"] <= low_max + 1e-9
        and high_min - 1e-9 <= row["ci_high"] <= high_max + 1e-9
    )


def assert_pass_rate(checks, min_rate):
    assert sum(checks) >= min_rate * len(checks)


def assert_within_rank_error(estimate, values, probability, relative_error):
    values, n = np.array(values), len(values)
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (probability + relative_error) * n + 1
    assert (values <= estimate).sum() >= (probability - relative_error) * n - 1


@parametrize_job("route_bootstrap_replicates")
def test_replicates_follow_bootstrap_distribution(result, varying_routes):
    rows_by_route = group_values(result, ROUTE_KEYS)
    assert rows_by_route.keys() == varying_routes.keys()
    ks_stats = []
    for route, rows in rows_by_route.items():
        assert sorted(row["replicate"] for row in rows) == list(range(1, 1001))
        assert {row["n"] for row in rows} == {len(varying_routes[route])}
        statistics = [row["statistic"] for row in rows]
        assert all(value is None or -1 <= value <= 1 for value in statistics)
        ks_stats.append(
            ks_statistic(
                statistics,
                reference_bootstrap_correlations(
                    varying_routes[route], REFERENCE_RESAMPLES
                ),
            )
        )
    assert_pass_rate([ks_stat <= 0.07 for ks_stat in ks_stats], 0.99)


@parametrize_job("route_bootstrap_interval")
def test_route_intervals_match_replicate_percentiles(
    result, varying_routes, replicates
):
    assert {itemgetter(*ROUTE_KEYS)(row) for row in result} == varying_routes.keys()
    for row in result:
        pairs, sorted_replicates = (
            by_route[itemgetter(*ROUTE_KEYS)(row)]
            for by_route in (varying_routes, replicates)
        )
        assert (row["n"], row["replicates"]) == (len(pairs), len(sorted_replicates))
        assert row["correlation"] == approx(
            np.corrcoef(np.transpose(pairs))[0, 1], abs=1e-12
        )
        for column, probability in (("ci_low", 0.025), ("ci_high", 0.975)):
            rank = int((len(sorted_replicates) + 1) * probability)
            assert (
                sorted_replicates[rank - 1] - 1e-12
                <= row[column]
                <= sorted_replicates[rank] + 1e-12
            )


@parametrize_job("route_bootstrap_histogram")
def test_route_histograms_match_replicate_counts(result, replicates):
    bins_by_route = group_values(
        result, ROUTE_KEYS, itemgetter("bin_no", "replicates", "density")
    )
    assert bins_by_route.keys() == replicates.keys()
    for route, bins in bins_by_route.items():
        bin_numbers, counts, densities = np.transpose(sorted(bins))
        assert bin_numbers.tolist() == list(range(-125, 126))
        # A replicate within rounding error of a bin edge may fall into either adjacent bin.
        bin_edges = bin_numbers * 0.008 + 0.004
        sorted_replicates = replicates[route]
        assert (
            sorted_replicates.searchsorted(bin_edges - 1e-12) <= counts.cumsum()
        ).all()
        assert (
            counts.cumsum() <= sorted_replicates.searchsorted(bin_edges + 1e-12)
        ).all()
        assert np.allclose(densities, counts / (0.008 * len(sorted_replicates)))


@parametrize_job("route_bootstrap_density")
def test_route_densities_approximate_exact_kde(result, replicates):
    points_by_route = group_values(
        result, ROUTE_KEYS, itemgetter("point_no", "x", "bandwidth", "density")
    )
    assert points_by_route.keys() == replicates.keys()
    for route, points in points_by_route.items():
        point_numbers, x, bandwidths, densities = np.array(
            sorted(points), dtype=float
        ).T
        values = replicates[route]
        iqr = np.subtract(*np.quantile(values, [0.75, 0.25]))
        std_dev = values.std(ddof=1)
        bandwidth = (
            0.9
            * (std_dev if iqr < 1e-9 else min(std_dev, iqr / 1.34))
            * len(values) ** -0.2
        )
        assert point_numbers.tolist() == list(range(1, 513))
        assert np.allclose(
            x, np.linspace(values[0], values[-1], 512), rtol=0, atol=1e-12
        )
        assert np.allclose(bandwidths, bandwidth, rtol=1e-9, atol=1e-12)
        if bandwidth < 1e-9:
            assert np.isnan(densities).all()
        else:
            exact_kde = np.exp(-(((x[:, None] - values) / bandwidth) ** 2) / 2).mean(
                axis=1
            )
            exact_kde /= bandwidth * np.sqrt(2 * np.pi)
            assert (densities >= 0).all() and np.abs(
                densities - exact_kde
            ).max() <= 0.004 * exact_kde.max()


@parametrize_job("network_bootstrap_interval")
def test_network_interval(result, sql):
    pairs = sorted(
        tuple(row.values())
        for row in sql("SELECT age, seconds FROM aged_trips WHERE seconds IS NOT NULL")
    )
    (row,) = result
    if not pairs or not np.ptp(pairs, axis=0).all():
        assert row == dict(
            n=len(pairs), correlation=None, std_error=None, ci_low=None, ci_high=None
        )
        return
    reference = np.concatenate(
        [
            reference_bootstrap_correlations(pairs, 50, seed)
            for seed in range(REFERENCE_RESAMPLES // 50)
        ]
    )
    assert row["n"] == len(pairs)
    assert row["correlation"] == approx(
        np.corrcoef(np.transpose(pairs))[0, 1], rel=1e-9
    )
    assert row["std_error"] == approx(reference.std(), rel=0.1)
    assert is_plausible_interval(row, reference)


@parametrize_job("bootstrap_custom_statistic")
def test_station_median_intervals(result, sql):
    trips = sql(
        "SELECT origin_id, minutes FROM repaired_trips WHERE origin_id + minutes IS NOT NULL ORDER BY minutes"
    )
    minutes_by_station = group_values(trips, ["origin_id"], itemgetter("minutes"))
    rng = np.random.default_rng(1)
    checks = []
    assert sorted((row["origin_id"],) for row in result) == sorted(minutes_by_station)
    for row in sorted(result, key=itemgetter("origin_id")):
        minutes = minutes_by_station[row["origin_id"],]
        assert (row["n"], row["estimate"]) == (len(minutes), approx(np.median(minutes)))
        reference = np.median(
            rng.choice(minutes, (REFERENCE_RESAMPLES, len(minutes))), axis=1
        )
        checks.append(is_plausible_interval(row, reference))
    assert_pass_rate(checks, 0.95)


@parametrize_job("gender_speed_bootstrap")
def test_gender_speed_intervals(result, sql):
    totals = sql(
        """
        SELECT gender, sum(metres) / 1000 AS km, sum(minutes) / 60 AS hours
        FROM measured_trips WHERE kmh > 0 AND gender IN ('M', 'F') GROUP BY gender, user_id ORDER BY user_id"""
    )
    totals_by_gender = group_values(totals, ["gender"], itemgetter("km", "hours"))
    rng = np.random.default_rng(1)
    assert sorted((row["gender"],) for row in result) == sorted(totals_by_gender)
    for row in sorted(result, key=itemgetter("gender")):
        rider_totals = np.array(totals_by_gender[row["gender"],])
        reference = np.divide(
            *(rng.poisson(1, (REFERENCE_RESAMPLES, len(rider_totals))) @ rider_totals).T
        )
        assert (row["riders"], row["weighted_kmh"]) == (
            len(rider_totals),
            approx(np.divide(*rider_totals.sum(axis=0))),
        )
        assert row["std_error"] == approx(np.nanstd(reference), rel=0.1)
        assert is_plausible_interval(row, reference)


@parametrize_job("trip_sample")
def test_sample_has_exact_size_and_unmodified_rows(result, sql):
    trips_by_id = {
        row["trip_id"]: row
        for row in sql(
            "SELECT trip_id, user_id, start_ts, weekday, minutes FROM parsed_trips"
        )
    }
    assert (
        len({row["trip_id"] for row in result})
        == len(result)
        == min(20_000, len(trips_by_id))
    )
    assert all(row == trips_by_id[row["trip_id"]] for row in result)
    sample_counts = Counter(row["weekday"] for row in result)
    for weekday, count in Counter(
        row["weekday"] for row in trips_by_id.values()
    ).items():
        assert sample_counts[weekday] / len(result) == approx(
            count / len(trips_by_id), abs=0.015
        )


@parametrize_job("approx_trip_quartiles")
def test_approximate_quartiles(result, sql):
    trips = sql("""
        SELECT user_id, epoch_us(start_ts) / 1e6 AS start_ts, epoch_us(end_ts) / 1e6 AS end_ts, minutes
        FROM parsed_trips""")
    assert (
        len({(row["column_name"], row["quartile"]) for row in result})
        == len(result)
        == 12
    )
    for row in result:
        values = [
            trip[row["column_name"]]
            for trip in trips
            if trip[row["column_name"]] is not None
        ]
        assert row["n"] == len(values)
        if values:
            assert_within_rank_error(
                row["estimate"], values, row["quartile"] / 4, 0.001
            )
        else:
            assert row["estimate"] is None


@parametrize_job("approx_station_fences")
def test_approximate_fences(result, sql):
    trips = sql(
        "SELECT origin_id, minutes FROM repaired_trips WHERE origin_id + minutes IS NOT NULL"
    )
    minutes_by_station = group_values(trips, ["origin_id"], itemgetter("minutes"))
    assert sorted((row["origin_id"],) for row in result) == sorted(minutes_by_station)
    for row in result:
        minutes = minutes_by_station[row["origin_id"],]
        assert_within_rank_error(row["q1"], minutes, 0.25, 0.005)
        assert_within_rank_error(row["q3"], minutes, 0.75, 0.005)
        assert row["fence"] == approx(row["q3"] + 1.5 * (row["q3"] - row["q1"]))
        assert (row["n"], row["outliers"]) == (
            len(minutes),
            sum(value > row["fence"] + 1e-9 for value in minutes),
        )


@parametrize_job("approx_station_riders")
def test_approximate_rider_counts(result, sql):
    exact_counts = sql("""
        SELECT station_id, coalesce(month, 'all') AS trip_period,
            count(*) AS trip_count, count(DISTINCT user_id) AS riders
        FROM (SELECT *, strftime(trip_date, '%Y-%m') AS month FROM station_visits)
        GROUP BY station_id, ROLLUP (month)""")
    key = itemgetter("station_id", "trip_period", "trip_count")
    assert sorted(map(key, result)) == sorted(map(key, exact_counts))
    for row, expected in zip(sorted(result, key=key), sorted(exact_counts, key=key)):
        assert 1 <= row["riders"] <= row["trip_count"]
        assert abs(row["riders"] - expected["riders"]) <= max(
            2, 0.05 * expected["riders"]
        )
