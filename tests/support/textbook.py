"""Reference statistics on plain lists, implemented independently of the library.

Distribution functions come from Apache Commons Math, which is on Spark's classpath.
"""

import math
import statistics
from collections import defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations

import numpy as np
from pyspark import SparkContext


def group_values(rows, keys, value_fn=lambda row: row):
    """Group rows by key tuple, collecting ``value_fn(row)`` into a list per group."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(value_fn(row))
    return groups


def mean(values):
    return float(statistics.mean(values)) if values else None


def quantile(values, probability):
    """Return the exact quantile, linearly interpolated at rank 1 + (n - 1) p."""
    sorted_values = sorted(values)
    position = (len(values) - 1) * Fraction(str(probability))
    lower = Fraction(sorted_values[math.floor(position)])
    upper = Fraction(sorted_values[math.ceil(position)])
    return lower + (upper - lower) * (position % 1)


@cache
def _get_commons_math_class(name):
    return getattr(SparkContext._jvm, f"org.apache.commons.math3.{name}")


def beta_cdf(x, a, b):
    return _get_commons_math_class("special.Beta").regularizedBeta(
        float(x), float(a), float(b)
    )


@cache
def beta_quantile(probability, a, b):
    distribution = _get_commons_math_class("distribution.BetaDistribution")(
        float(a), float(b), 1e-14
    )
    return distribution.inverseCumulativeProbability(probability)


@cache
def t_quantile(probability, dof):
    return _get_commons_math_class("distribution.TDistribution")(
        float(dof), 1e-13
    ).inverseCumulativeProbability(probability)


def t_interval(values):
    if len(set(values)) < 2:
        return {"ci_low": None, "ci_high": None}
    margin = (
        t_quantile(0.975, len(values) - 1)
        * statistics.stdev(values)
        / math.sqrt(len(values))
    )
    return {"ci_low": mean(values) - margin, "ci_high": mean(values) + margin}


def welch_t_test(x, y, tail=0.025):
    """Run Welch's t-test on mean(x) - mean(y), with probability ``tail`` beyond each confidence bound."""
    fields = ("t_stat", "dof", "p_value", "p_greater", "ci_low", "ci_high")
    if min(len(x), len(y)) < 2 or len(set(x)) == len(set(y)) == 1:
        return dict.fromkeys(fields)
    vx = statistics.variance(x) / len(x)
    vy = statistics.variance(y) / len(y)
    mean_diff = mean(x) - mean(y)
    std_error = math.sqrt(vx + vy)
    t = mean_diff / std_error
    dof = (vx + vy) ** 2 / (vx**2 / (len(x) - 1) + vy**2 / (len(y) - 1))
    p = beta_cdf(dof / (dof + t * t), dof / 2, 0.5)
    margin = t_quantile(1 - tail, dof) * std_error
    p_values = (max(p, 2.2e-16), max(p / 2 if t > 0 else 1 - p / 2, 2.2e-16))
    return dict(
        zip(fields, (t, dof, *p_values, mean_diff - margin, mean_diff + margin))
    )


def anova(samples):
    """Compute the one-way ANOVA table for a list of non-empty samples."""
    values = [value for sample in samples for value in sample]
    grand_mean = mean(values)
    means = [mean(sample) for sample in samples]
    ss_between = sum(
        len(sample) * (sample_mean - grand_mean) ** 2
        for sample, sample_mean in zip(samples, means)
    )
    ss_within = sum(
        (value - sample_mean) ** 2
        for sample, sample_mean in zip(samples, means)
        for value in sample
    )
    d1 = len(samples) - 1
    d2 = len(values) - len(samples)
    f = ss_between / d1 / (ss_within / d2) if d1 and ss_within else None
    p = (
        None
        if f is None
        else max(beta_cdf(d2 / (d2 + d1 * f), d2 / 2, d1 / 2), 2.2e-16)
    )
    table = dict(
        ss_between=ss_between,
        ss_within=ss_within,
        dof_between=d1,
        dof_within=d2,
        f_stat=f,
        p_value=p,
    )
    return table if samples else dict.fromkeys(table)


def chi_square_tail(statistic, dof):
    return _get_commons_math_class("special.Gamma").regularizedGammaQ(
        dof / 2, statistic / 2
    )


def chi_square_test(table):
    """Run a chi-square independence test on a two-column contingency table, using each cell's expected count."""
    col_totals = [sum(column) for column in zip(*table)]
    expected = [
        [Fraction(sum(row) * col_total, sum(col_totals)) for col_total in col_totals]
        for row in table
    ]
    statistic = float(
        sum(
            (obs - exp) ** 2 / exp
            for rows in zip(table, expected)
            for obs, exp in zip(*rows)
        )
    )
    level_counts = {
        "levels": len(table),
        "thin_levels": sum(min(row) < 5 for row in expected),
    }
    if len(table) == 1:
        return level_counts | dict.fromkeys(("chi_square", "cramers_v", "p_value"))
    p_value = max(chi_square_tail(statistic, len(table) - 1), 2.2e-16)
    return level_counts | {
        "chi_square": statistic,
        "cramers_v": math.sqrt(statistic / sum(col_totals)),
        "p_value": p_value,
    }


def studentized_range_tail(q, k, dof):
    """Compute the studentized range's upper-tail probability by Gauss-Legendre quadrature of its definition."""
    nodes, weights = _gauss_legendre_rule()
    low = max(0, 1 - 7 / math.sqrt(dof))
    high = min(1 + 8 / math.sqrt(dof), 14 / max(q, 1e-9))
    if high <= low:
        return 0.0
    s = low + (high - low) * (nodes + 1) / 2
    z = 9 * nodes
    log_constant = dof / 2 * math.log(dof / 2) + math.log(2) - math.lgamma(dof / 2)
    log_density = log_constant + (dof - 1) * np.log(s) - dof * s * s / 2
    erf = np.frompyfunc(math.erf, 1, 1)
    interval_prob = (
        erf(z / math.sqrt(2)) - erf((z - q * s[:, None]) / math.sqrt(2))
    ).astype(float) / 2
    tail_prob = 1 - k * interval_prob ** (k - 1) @ (
        9 * weights * np.exp(-z * z / 2) / math.sqrt(math.tau)
    )
    return float((high - low) / 2 * (weights * np.exp(log_density)) @ tail_prob)


@cache
def _gauss_legendre_rule():
    return np.polynomial.legendre.leggauss(160)


@cache
def range_quantile(k, dof):
    """Find the studentized range's upper 5% critical value by the secant method on the log tail probability."""
    points = [
        (q, math.log(studentized_range_tail(q, k, dof) / 0.05))
        for q in (3 + math.log(k) / 2, 4 + math.log(k) / 2)
    ]
    while abs(points[-1][1]) > 1e-10:
        (q0, residual0), (q1, residual1) = points[-2:]
        q = q1 - residual1 * (q1 - q0) / (residual1 - residual0)
        points.append((q, math.log(studentized_range_tail(q, k, dof) / 0.05)))
    return points[-1][0]


def tukey(samples):
    """Yield Tukey HSD results as ``(a, b, comparison)`` for a dict of samples keyed by level."""
    table = anova(list(samples.values()))
    for a, b in combinations(sorted(samples), 2):
        mean_diff = mean(samples[b]) - mean(samples[a])
        comparison = {
            "mean_diff": mean_diff,
            "ci_low": None,
            "ci_high": None,
            "p_adj": None,
        }
        if table["ss_within"]:
            k, dof = len(samples), table["dof_within"]
            std_error = math.sqrt(
                table["ss_within"]
                / dof
                / 2
                * (1 / len(samples[a]) + 1 / len(samples[b]))
            )
            margin = range_quantile(k, dof) * std_error
            p = studentized_range_tail(abs(mean_diff) / std_error, k, dof)
            comparison |= {
                "ci_low": mean_diff - margin,
                "ci_high": mean_diff + margin,
                "p_adj": max(p, 1e-7),
            }
        yield a, b, comparison


def reference_bootstrap_correlations(pairs, resamples, seed=1):
    """Return the correlation of each resample drawn with replacement, or NaN where a variable is constant."""
    samples = np.array(pairs, dtype=float)[
        np.random.default_rng(seed).integers(len(pairs), size=(resamples, len(pairs)))
    ]
    centred = samples - samples.mean(axis=1, keepdims=True)
    denominator = np.sqrt((centred**2).sum(axis=1).prod(axis=1))
    has_variance = (np.ptp(samples, axis=1) > 0).all(axis=1)
    return centred.prod(axis=2).sum(axis=1) / np.where(
        has_variance, denominator, np.nan
    )


def ks_statistic(a, b):
    """Compute the two-sample Kolmogorov-Smirnov statistic, sorting NaN first and rounding inputs to nine decimals."""
    a, b = (
        np.sort(np.nan_to_num(np.array(sample, dtype=float), nan=-1e9).round(9))
        for sample in (a, b)
    )
    points = np.concatenate([a, b])
    return np.abs(
        a.searchsorted(points, "right") / a.size
        - b.searchsorted(points, "right") / b.size
    ).max()
