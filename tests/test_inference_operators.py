"""Check hypothesis tests and regression models on worked examples, each alternative, and degenerate inputs."""

import math
import random
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pytest import approx

from tests.support import textbook
from tripstats.functions.distributions import (
    studentized_range_quantile,
    studentized_range_tail,
    t_quantile,
)
from tripstats.operators.anova import level_moments, one_way_anova, tukey_hsd
from tripstats.operators.hypotheses import adjust_false_discoveries
from tripstats.operators.means import mean_interval, welch_test
from tripstats.operators.moments import moments, pooled_moments
from tripstats.operators.proportions import binomial_test, proportion_power
from tripstats.operators.regression import linear_model, logistic_model


def test_binomial_worked_example_and_edge_cases(frame):
    counts_df = frame(
        [(198, 1073), (0, 10), (10, 10), (0, 0)], "successes long, n long"
    )
    example, no_successes, all_successes, no_trials = binomial_test(
        counts_df, 0.2, "less"
    ).collect()
    assert (example.share, example.ci_low, example.ci_high) == approx(
        (0.1845294, 0, 0.2051093), abs=5e-8
    )
    assert example.p_value == approx(0.1088, abs=5e-5)
    assert (
        no_successes.p_value,
        all_successes.p_value,
        all_successes.ci_high,
        no_trials.p_value,
    ) == (approx(0.8**10), 1, 1, None)


def test_binomial_alternatives(frame):
    counts_df = frame([(7, 10)], "successes long, n long")
    greater, two_sided = (
        binomial_test(counts_df, 0.5, alternative).first()
        for alternative in ("greater", "two-sided")
    )
    assert (greater.p_value, greater.ci_low, greater.ci_high) == approx(
        (176 / 1024, textbook.beta_quantile(0.05, 7, 4), 1)
    )
    assert (two_sided.p_value, two_sided.ci_low, two_sided.ci_high) == approx(
        (352 / 1024, 0.3475471, 0.9332605)
    )
    with pytest.raises(ValueError):
        binomial_test(counts_df, 0.5, "sideways")


def test_power_matches_worked_example(frame):
    designs_df = frame(
        [(1073, proportion) for proportion in (0.15, 0.17, 0.18, 0.19, 0.2)],
        "n long, share double",
    )

    def compute_power(alternative):
        return [
            row.power
            for row in proportion_power(
                designs_df, col("share"), 0.2, alternative
            ).collect()
        ]

    assert compute_power("less") == approx(
        [0.996271, 0.812680, 0.510229, 0.206672, 0.05], abs=5e-7
    )
    assert (compute_power("greater")[-1], compute_power("two-sided")[-1]) == approx(
        (0.05, 0.05)
    )
    assert (
        compute_power("greater")[1]
        < compute_power("two-sided")[1]
        < compute_power("less")[1]
    )


@pytest.mark.parametrize(
    ("difference", "t", "dof", "interval"),
    [
        (25.02425 - 27.66453, -80.135, 1224267.0, (-2.704855, -2.575701)),
        (170.9119 - 102.1259, 9.2104, 355.78, (54.09842, 83.47352)),
    ],
)
def test_welch_intervals_match_worked_examples(spark, difference, t, dof, interval):
    margin = (
        spark.range(1).select(t_quantile(0.975, lit(dof))).first()[0] * difference / t
    )
    assert (difference - margin, difference + margin) == approx(interval, rel=4e-6)


def test_welch_one_sided_alternatives_are_symmetric(frame):
    x, y = [4.0, 6.5, 7.0, 9.0], [1.0, 2.0, 6.0]
    df = frame(
        [(True, v) for v in x]
        + [(False, v) for v in y]
        + [(None, 99.0), (True, None), (False, math.nan)],
        "side boolean, v double",
    )
    expected = textbook.welch_t_test(x, y)
    greater = welch_test(
        df, "v", col("side"), alternative="greater", confidence=0.975
    ).first()
    less = welch_test(
        df, "v", ~col("side"), alternative="less", confidence=0.975
    ).first()
    assert (greater.t_stat, greater.p_value, greater.ci_low) == approx(
        [expected[k] for k in ("t_stat", "p_greater", "ci_low")]
    )
    assert (less.t_stat, less.p_value, less.ci_high) == approx(
        (-greater.t_stat, greater.p_value, -greater.ci_low)
    )
    assert (less.ci_low, greater.ci_high) == (-math.inf, math.inf)


def test_mean_interval_is_null_for_constant_column_across_partitions(spark):
    assert mean_interval(spark.range(0, 343, 1, 7), lit(0.1)).select(
        "n", "ci_low"
    ).collect() == [(343, None)]


def test_tukey_p_values_match_worked_examples(frame):
    pairs_df = frame(
        [
            (-0.220567463, 0.02230132),
            (0.246078782, 0.47108702),
            (0.156576430, 0.39992922),
        ],
        "diff double, high double",
    )
    num_levels, dof = lit(10), lit(2e6)
    q = (
        F.abs("diff")
        * studentized_range_quantile(0.95, num_levels, dof)
        / (col("high") - col("diff"))
    )
    assert [
        row[0]
        for row in pairs_df.select(studentized_range_tail(q, num_levels, dof)).collect()
    ] == approx([0.1130906, 0.0192947, 0.5736090], abs=2e-6)


def test_anova_is_undefined_for_single_level_or_zero_within_group_variance(frame):
    rows = [
        ("one level", 1, 1.0),
        ("one level", 1, 2.0),
        ("flat", 1, 1.0),
        ("flat", 1, 1.0),
        ("flat", 2, 3.0),
        ("flat", None, 9.0),
    ]
    moments_df = level_moments(
        frame(rows, "k string, level int, v double"), "v", "level", ["k"]
    )
    assert sorted(
        one_way_anova(moments_df, ["k"]).select("k", "n", "p_value").collect()
    ) == [("flat", 3, None), ("one level", 2, None)]
    assert tukey_hsd(moments_df, "level", ["k"]).collect() == [
        ("flat", 1, 2, 2.0, None, None, None)
    ]


def test_tukey_with_many_levels_matches_reference(frame):
    rng = random.Random(3)
    samples = {
        level: [rng.gauss(level / 40, 1) for _ in range(4)] for level in range(150)
    }
    df = frame(
        [(level, value) for level, values in samples.items() for value in values],
        "level int, v double",
    )
    actual = {
        tuple(row[:2]): row
        for row in tukey_hsd(level_moments(df, "v", "level"), "level").collect()
    }
    assert len(actual) == 150 * 149 // 2
    for a, b, expected in islice(textbook.tukey(samples), 149):
        assert {name: actual[a, b][name] for name in expected} == approx(
            expected, rel=1e-5
        )


def test_pooled_moments_are_numerically_stable_with_large_offset(spark):
    df = spark.range(50_000).selectExpr(
        "floor(sqrt(id * 97)) AS sample", "1e7 + id % 13 + id % 1000 / 100 AS v"
    )
    moments_df = df.groupBy("sample").agg(moments("v").alias("moments"))
    pooled = moments_df.agg(pooled_moments(col("moments"))).first()[0]
    assert pooled.squares == approx(
        df.toArrow()["v"].to_numpy().var() * 50_000, rel=1e-8
    )


def test_fdr_adjustment_matches_benjamini_hochberg(frame):
    rng = random.Random(5)
    p_values = sorted(
        [rng.random() ** 4 for _ in range(400)]
        + [0.0, 1e-300, 0.03, 0.03]
        + [1.0] * 200
    )
    scaled = [p * len(p_values) / rank for rank, p in enumerate(p_values, 1)]
    adjusted_df = adjust_false_discoveries(
        frame(list(enumerate([*p_values, None])), "id int, p_value double")
    )
    *non_null_rows, null_row = sorted(adjusted_df.collect())
    assert [row.q_value for row in non_null_rows] == approx(
        [min(scaled[rank:]) for rank in range(len(scaled))], rel=1e-12, abs=0
    )
    assert (null_row.q_value, null_row.discovered) == (None, None)


def test_linear_model_handles_exact_fit_constant_response_and_collinearity(frame):
    grid = [(a, b) for a in (0.1, 0.7, 1e3) for b in (0.0, 1.0)]
    rows = [("exact", a, b, 5000 + 2 * a - 3 * b) for a, b in grid] + [
        ("exact", None, 0.0, 1.0)
    ]
    rows += [("constant", a, b, 0.1) for a, b in grid] + [
        ("collinear", a, 3 * a + 1, b) for a, b in grid
    ]
    df = frame(rows, "k string, a double, b double, y double")
    fits = {
        row.k: row
        for row in linear_model(
            df, "y", {"a": col("a"), "b": col("b")}, ["k"]
        ).collect()
    }
    assert (fits["exact"].n, fits["exact"].coefficients, fits["exact"].rmse) == (
        6,
        approx([5000, 2, -3]),
        0,
    )
    assert (fits["constant"].coefficients, fits["constant"].r_squared) == (
        approx([0.1, 0, 0]),
        None,
    )
    assert fits["collinear"].coefficients is None


def test_logistic_model_with_binary_predictor_returns_log_odds(frame):
    df = frame(
        [(0, True)]
        + [(0, False)] * 3
        + [(1, True)] * 4
        + [(1, False), (1, None), (None, True)],
        "x int, y boolean",
    )
    intercept, slope = logistic_model(df, col("y"), {"x": col("x")}).collect()
    assert (intercept.coefficient, slope.coefficient, slope.n) == approx(
        (math.log(1 / 3), math.log(12), 9), rel=1e-10
    )


def test_logistic_model_converges_on_nearly_separable_data(frame):
    rows = [
        (-1.0, False, 10**12),
        (-1e-4, True, 1),
        (1e-4, False, 1),
        (1.0, True, 10**12),
    ]
    model_df = logistic_model(
        frame(rows, "x double, y boolean, count long"),
        col("y"),
        {"x": col("x")},
        "count",
    )
    intercept, slope = (row.coefficient for row in model_df.collect())
    x, y, count = np.array(rows, dtype=float).T
    sign = 2 * y - 1
    assert intercept == approx(0, abs=1e-6)
    assert (count * sign * x / (1 + np.exp(sign * slope * x))).sum() == approx(
        0, abs=1e-12
    )


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param([(1, False), (2, False), (3, True), (4, True)], id="separated"),
        pytest.param(
            [(0, False), (0, True), (1, True), (1, True)], id="separated but for ties"
        ),
        pytest.param(
            [(4, False), (5, False), (5, True), (5, True), (9, True)],
            id="ties away from zero",
        ),
        pytest.param([(1, True), (2, True)], id="one outcome"),
        pytest.param([(2, False), (2, True)], id="constant term"),
    ],
)
def test_logistic_model_without_a_unique_finite_fit_is_null(frame, rows):
    model_df = logistic_model(
        frame(rows, "x int, y boolean"), col("y"), {"x": col("x")}
    )
    assert model_df.collect() == [
        ("intercept", None, len(rows), None),
        ("x", None, len(rows), None),
    ]
