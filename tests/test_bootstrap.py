"""Test that bootstraps are deterministic and that sharding a large group preserves its bootstrap distribution."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pytest import approx

from tests.support.textbook import ks_statistic, reference_bootstrap_correlations
from tripstats.numerics.resampling import weighted_median
from tripstats.operators import bootstrap
from tripstats.operators.bootstrap import (
    bootstrap_aggregate,
    bootstrap_correlation,
    bootstrap_statistic,
)
from tripstats.operators.replicates import (
    percentile_interval,
    replicate_density,
    replicate_histogram,
)


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(2)
    x = rng.integers(18, 70, 300).astype(float)
    return {
        "large": list(zip(x, (x * 5 + rng.exponential(300, 300)).round()))
        + [(30.0, 400.0)] * 150,
        "pair": [(0.1, 0.3), (0.7, 0.2)],
        "far outlier": [(-2e9, 7.0), (30.0, 5.0), (31.0, 9.0), (33.0, 6.0)],
        "constant": [(30.0, float(y)) for y in range(100)],
        None: [(1.0, 1.0), (2.0, 5.0), (4.0, 2.0), (4.0, 2.0)],
    }


@pytest.fixture(scope="module")
def table(frame, groups):
    rows = [(name, x, y) for name, pairs in groups.items() for x, y in pairs] + [
        ("pair", None, 1.0)
    ]
    return frame(
        [(index, *row) for index, row in enumerate(rows)],
        "id long, k string, x double, y double",
    )


def collect_by_group(bootstrap_df):
    return {row.k: row for row in bootstrap_df.collect()}


def test_sharded_correlations_match_reference_regardless_of_partitioning(
    table, groups, monkeypatch
):
    monkeypatch.setattr(bootstrap, "ENTRIES_PER_SHARD", 40)

    def run_bootstrap(df, **options):
        return collect_by_group(bootstrap_correlation(df, "x", "y", ["k"], **options))

    results = run_bootstrap(table)
    assert results.keys() == groups.keys()
    for name, pairs in groups.items():
        assert results[name].n == len(pairs)
        assert (
            ks_statistic(
                results[name].replicates, reference_bootstrap_correlations(pairs, 5000)
            )
            < 0.06
        )
    assert results["large"].estimate == approx(
        np.corrcoef(np.transpose(groups["large"]))[0, 1]
    )
    assert results.pop("constant").estimate is None
    assert run_bootstrap(table.repartition(5, "y"), varying_only=True) == results


def test_replicates_are_independent_of_task_size(table):
    unsplit, split = (
        collect_by_group(
            bootstrap_correlation(table, "x", "y", ["k"], 50, rows_per_task=size)
        )
        for size in (4096, 1)
    )
    assert unsplit == split
    unsplit, split = (
        collect_by_group(
            bootstrap_statistic(
                table, "y", weighted_median, ["k"], 95, entries_per_task=size
            )
        )
        for size in (4096, 7)
    )
    assert unsplit == split


def test_handles_group_with_over_a_million_distinct_values(spark):
    result = bootstrap_statistic(
        spark.range(1_000_001), "id", weighted_median, resamples=12
    ).first()
    assert (result.n, result.estimate) == (1_000_001, 500_000)
    assert result.replicates == approx([500_000] * 12, abs=2500)


def test_different_seeds_produce_different_replicates(table):
    first, second = (
        bootstrap_correlation(table, "x", "y", resamples=20, seed=seed).first()
        for seed in (0, 1)
    )
    assert first.estimate == second.estimate and first.replicates != second.replicates


def test_supports_custom_numpy_statistic_with_resamples_split_across_tasks(
    table, groups
):
    def weighted_mean(values, counts):
        return counts @ values / counts.sum(axis=1)

    def run_bootstrap(df):
        return collect_by_group(
            bootstrap_statistic(
                df, "y", weighted_mean, ["k"], resamples=2001, entries_per_task=40
            )
        )

    values = np.transpose(groups["large"])[1]
    results = run_bootstrap(table)
    assert len(results["large"].replicates) == 2001
    assert results["large"].estimate == approx(values.mean())
    assert np.std(results["large"].replicates) == approx(
        values.std() / np.sqrt(len(values)), rel=0.06
    )
    assert run_bootstrap(table.repartition(5, "x")) == results


def test_supports_custom_spark_aggregate(table, groups):
    def weighted_mean(weight):
        return F.sum(weight * col("y")) / F.sum(weight)

    values = np.transpose(groups["large"])[1]
    results = collect_by_group(bootstrap_aggregate(table, weighted_mean, ["id"], ["k"]))
    assert (results["large"].n, results["large"].estimate) == (
        450,
        approx(values.mean()),
    )
    assert np.std(results["large"].replicates) == approx(
        values.std() / np.sqrt(len(values)), rel=0.1
    )
    assert len(results["pair"].replicates) == 1000
    assert results["pair"].replicates.count(None) == approx(1000 * np.exp(-3), abs=25)


def test_summaries_handle_null_or_constant_replicates(frame):
    bootstrap_df = frame(
        [("undefined", [None, None]), ("equal", [1.0, None, 1.0])],
        "k string, replicates array<double>",
    )
    assert percentile_interval(bootstrap_df).collect() == [
        ("undefined", 0, None, None, None),
        ("equal", 2, 0, 1, 1),
    ]
    assert [
        row.density for row in replicate_density(bootstrap_df, points=3).collect()
    ] == [None] * 6


def test_percentile_interval_alternatives_and_right_closed_histogram_bins(frame):
    bootstrap_df = frame(
        [([None, math.nan, math.inf, *map(float, range(999, 0, -1))],)],
        "replicates array<double>",
    )
    expected = {
        "two-sided": (50, 950),
        "less": (-math.inf, 900),
        "greater": (100, math.inf),
    }
    for alternative, bounds in expected.items():
        interval = percentile_interval(bootstrap_df, 0.9, alternative).first()
        assert tuple(interval) == approx((999, np.arange(999).std(ddof=1), *bounds))
    bins = replicate_histogram(bootstrap_df, 400, -400, 1200).collect()
    assert [tuple(row[:2]) for row in bins] == [
        (-1, 0),
        (0, 200),
        (1, 400),
        (2, 399),
        (3, 0),
    ]
