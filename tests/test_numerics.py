"""Check the NumPy helpers against exact arithmetic, published tables and mathematical identities."""

import math
import subprocess
import sys
from fractions import Fraction
from statistics import NormalDist

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pytest import approx

from tests.support import textbook
from tripstats.numerics import beta, resampling, smoothing, studentized_range
from tripstats.numerics.fences import trim_until_stable

pytestmark = pytest.mark.filterwarnings("ignore::RuntimeWarning")
property_test = settings(deadline=None, derandomize=True, database=None)
whole_numbers = st.lists(
    st.integers(0, 40) | st.integers(0, 5000), min_size=1, max_size=60
)


def call_with_scalars(func, *args):
    return func(*(np.array([arg], dtype=float) for arg in args))[0]


@property_test
@given(st.integers(1, 400), st.floats(0, 1), st.integers(1, 99))
def test_binomial_tails_equal_exact_sums(trials, success_rate, percent):
    successes = round(trials * success_rate)
    masses = [
        math.comb(trials, k) * percent**k * (100 - percent) ** (trials - k)
        for k in range(trials + 1)
    ]
    expected_cdf = Fraction(sum(masses[: successes + 1]), 100**trials)
    expected_p_value = Fraction(
        sum(mass for mass in masses if mass <= masses[successes]), 100**trials
    )
    assert call_with_scalars(
        beta.binomial_cdf, successes, trials, percent / 100
    ) == approx(float(expected_cdf), rel=1e-10, abs=1e-290)
    assert call_with_scalars(
        beta.binomial_two_sided, successes, trials, percent / 100
    ) == approx(float(expected_p_value), rel=1e-10, abs=1e-290)


def test_binomial_cdf_matches_normal_approximation_for_trillions_of_trials():
    trials = 4e12
    std_dev = math.sqrt(4e12 * 0.2 * 0.8)
    for z in (-6, -1, 0, 0.01, 2):
        successes = round(trials * 0.2 + z * std_dev)
        expected = NormalDist().cdf((successes + 0.5 - trials * 0.2) / std_dev)
        assert call_with_scalars(beta.binomial_cdf, successes, trials, 0.2) == approx(
            expected, rel=1e-4
        )


@property_test
@given(st.floats(1e-6, 1 - 1e-6), st.floats(-0.3, 9), st.floats(-0.3, 9))
def test_beta_quantile_inverts_cdf(probability, log_a, log_b):
    a, b = 10**log_a, 10**log_b
    odds = math.exp(call_with_scalars(beta.quantile_log_odds, probability, a, b))
    assert call_with_scalars(beta.cdf, odds, a, b) == approx(probability, rel=1e-8)


@pytest.mark.parametrize(
    ("means", "dof", "critical"),
    [
        (2, 1, 17.969),
        (3, 2, 8.331),
        (3, 10, 3.877),
        (7, 20, 4.620),
        (10, 60, 4.646),
        (10, 1e12, 4.474),
        (100, 120, 6.275),
    ],
)
def test_studentized_range_matches_published_five_percent_critical_values(
    means, dof, critical
):
    assert call_with_scalars(studentized_range.quantile, 0.95, means, dof) == approx(
        critical, abs=6e-4
    )


@pytest.mark.parametrize("dof", [1, 2, 5, 49, 50, 3000, 4e12])
@pytest.mark.parametrize("t", [0, 0.3, 2, 5, 40])
def test_studentized_range_of_two_means_matches_two_sided_t_test(dof, t):
    expected = call_with_scalars(beta.cdf, dof / t**2 if t else math.inf, dof / 2, 0.5)
    assert call_with_scalars(
        studentized_range.tail, math.sqrt(2) * t, 2, dof
    ) == approx(expected, rel=1e-9, abs=1e-12)


@property_test
@given(whole_numbers)
def test_trimming_matches_iterative_outlier_removal(values):
    inliers, iterations = values, 0
    while max(inliers) > (
        fence := (
            5 * textbook.quantile(inliers, 0.75) - 3 * textbook.quantile(inliers, 0.25)
        )
        / 2
    ):
        inliers, iterations = [
            value for value in inliers if value <= fence
        ], iterations + 1
    value_counts = np.unique(np.array(values, dtype=float), return_counts=True)
    assert trim_until_stable(*value_counts, 1.5) == (
        len(inliers),
        iterations,
        float(fence),
        approx(np.mean(inliers)),
    )


@property_test
@given(whole_numbers)
def test_weighted_median_matches_median_of_repeated_values(values):
    unique_values, counts = np.unique(values, return_counts=True)
    assert resampling.weighted_median(unique_values, counts[None, :]) == np.median(
        values
    )


@pytest.mark.parametrize(
    "weights", [[1, 2, 1, 4], [1000, 10, 5_000_000_000], [11, 1, 40, 3], [20, 30]]
)
def test_resamples_have_requested_size_and_multinomial_moments(weights):
    weights = np.array(weights)
    counts = np.vstack(
        list(
            resampling.draw_counts(
                resampling.random_stream(-5), weights, np.full(40_000, weights.sum())
            )
        )
    )
    assert (counts.sum(axis=1) == weights.sum()).all()
    assert counts.mean(axis=0) == approx(weights, rel=0.02)
    assert counts.var(axis=0) == approx(
        weights * (1 - weights / weights.sum()), rel=0.05
    )


def test_shard_resample_sizes_sum_to_group_size():
    shard_sizes = np.array([3, 40, 7])
    total_draws = sum(
        resampling.resampled_sums(
            9,
            200,
            np.zeros(size),
            np.zeros(size),
            np.ones(size, dtype=int),
            shard,
            shard_sizes,
        )[::6]
        for shard, size in enumerate(shard_sizes)
    )
    assert (total_draws == 50).all()


def test_percentile_ranks_are_integers_when_possible_and_clamped_to_bounds():
    assert [resampling.percentile_rank(999, p) for p in (0.025, 0.975)] == approx(
        [25, 975]
    )
    assert [resampling.percentile_rank(9, p) for p in (0.025, 0.975)] == [1, 9]
    assert resampling.percentile_rank(0, 0.5) == 0


@property_test
@given(whole_numbers.filter(lambda values: len(set(values)) > 1))
def test_density_curve_approximates_exact_kde(values):
    values = np.array(sorted(values), dtype=float)
    x_min, x_max, bandwidth, densities = smoothing.density_curve(values, 512)
    exact_kde = np.exp(
        -(((np.linspace(x_min, x_max, 512)[:, None] - values) / bandwidth) ** 2) / 2
    ).mean(axis=1)
    exact_kde /= bandwidth * math.sqrt(math.tau)
    assert np.abs(densities - exact_kde).max() <= 0.004 * exact_kde.max()


def test_pickled_helpers_run_without_package_installed(tmp_path):
    pickled_task = cloudpickle.dumps(
        (beta.binomial_cdf, np.array([[0.0], [2.0], [0.5]]))
    )
    script = (
        "import pickle, sys; sys.modules['tripstats'] = None; "
        "function, arguments = pickle.load(sys.stdin.buffer); print(function(*arguments)[0])"
    )
    worker = subprocess.run(
        [sys.executable, "-c", script],
        input=pickled_task,
        cwd=tmp_path,
        capture_output=True,
        check=True,
    )
    assert float(worker.stdout) == approx(0.25)
