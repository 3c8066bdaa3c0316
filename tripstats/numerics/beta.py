"""The beta distribution, from which the t, F and binomial distributions are derived.

A point x is represented by its odds x / (1 - x), which preserves the precision of both x and 1 - x when a parameter is
in the trillions. All arguments are float arrays of equal length.
"""

import math
from statistics import NormalDist

import numpy as np


def cdf(odds: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Evaluate the regularised incomplete beta function; NaN unless both parameters are positive."""
    x, y = 1 / (1 + 1 / odds), 1 / (1 + odds)
    is_upper_tail = odds > a / b
    x, y, a, b = np.where(is_upper_tail, (y, x, b, a), (x, y, a, b))
    x = np.where((a > 0) & (b > 0), x, np.nan)
    tail_prob = np.exp(_log_kernel(x, y, a, b)) / _continued_fraction(x, y, a, b)
    return np.where(is_upper_tail, 1 - tail_prob, tail_prob)


def quantile_log_odds(
    probability: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return a quantile's log odds. The tail is log-concave in the log odds, so Newton's method always converges."""
    is_upper_tail = probability > 0.5
    tail_prob, a, b = np.where(
        is_upper_tail, (1 - probability, b, a), (probability, a, b)
    )
    log_odds = np.log(a / b) + _map_distinct(NormalDist().inv_cdf, tail_prob) * np.sqrt(
        1 / a + 1 / b
    )
    active = np.flatnonzero(np.isfinite(log_odds))
    while active.size:
        odds = np.exp(log_odds[active])
        current_prob = cdf(odds, a[active], b[active])
        slope = (
            np.exp(_log_kernel(odds / (1 + odds), 1 / (1 + odds), a[active], b[active]))
            / current_prob
        )
        residual = np.log(current_prob / tail_prob[active])
        log_odds[active] -= residual / slope
        active = active[np.abs(residual) > 1e-7]
    return np.where(is_upper_tail, -log_odds, log_odds)


def binomial_cdf(
    successes: np.ndarray, trials: np.ndarray, chance: np.ndarray
) -> np.ndarray:
    """Return P(X <= successes) for a binomial X with success probability ``chance``."""
    beta_cdf = cdf((1 - chance) / chance, trials - successes, successes + 1)
    return np.select([successes < 0, successes >= trials], [0.0, 1.0], beta_cdf)


def binomial_two_sided(
    successes: np.ndarray, trials: np.ndarray, chance: np.ndarray
) -> np.ndarray:
    """Return the two-sided exact binomial p-value: the observed tail plus the opposite tail.

    The opposite tail starts at the first outcome past the mean that is no more likely than the observed one.
    """
    above_mean = successes > trials * chance
    successes, chance = np.where(
        above_mean, (trials - successes, 1 - chance), (successes, chance)
    )

    def log_weight(count):
        return _log_kernel(chance, 1 - chance, count + 1, trials - count + 1)

    observed = log_weight(successes) + 1e-7
    low, high = np.ceil(trials * chance), trials + 1
    while (low < high).any():
        mid = (low + high) // 2
        is_more_likely = (low < high) & (log_weight(np.minimum(mid, trials)) > observed)
        low, high = np.where(is_more_likely, (mid + 1, high), (low, mid))
    return np.minimum(
        1,
        binomial_cdf(successes, trials, chance)
        + binomial_cdf(trials - low, trials, 1 - chance),
    )


def _log_kernel(x, y, a, b):
    """Compute log(x^a y^b / B(a, b)) in Loader's (2000) saddle-point form to avoid catastrophic cancellation."""
    total, delta = a + b, b * x - a * y

    def deviance(count, shift, prob):
        return count * np.where(
            np.abs(shift) < count / 2,
            np.log1p(shift / count),
            np.log(total * prob / count),
        )

    correction = _stirling_error(total) - _stirling_error(a) - _stirling_error(b)
    return (
        deviance(a, delta, x)
        + deviance(b, -delta, y)
        + np.log(a * b / total / math.tau) / 2
        + correction
    )


def _stirling_error(z):
    series = np.polyval([1 / 1188, -1 / 1680, 1 / 1260, -1 / 360, 1 / 12], z**-2) / z
    clipped = np.clip(z, 1e-300, 15)
    direct = (
        _map_distinct(math.lgamma, clipped)
        - (clipped - 0.5) * np.log(clipped)
        + clipped
        - math.log(math.tau) / 2
    )
    return np.where(z < 15, direct, series)


def _continued_fraction(x, y, a, b):
    """Evaluate DiDonato and Morris's (1992) continued fraction for x <= the mean, iterating each row to convergence."""
    lead_term = a * y - b * x + 1
    value = a * lead_term / (a + 1)
    active, c, d, m = np.arange(x.size), value.copy(), np.zeros_like(x), 0
    while active.size:
        m += 1
        common_term = m * (b - m) * x / (a + 2 * m - 1)
        numerator = common_term * (a + m - 1) * (a + b + m - 1) * x / (a + 2 * m - 1)
        denominator = (
            m + common_term + (a + m) * (lead_term + m * (2 - x)) / (a + 2 * m + 1)
        )
        c, d = denominator + numerator / c, 1 / (denominator + numerator * d)
        value[active] *= c * d
        unconverged = np.abs(c * d - 1) > 1e-15
        active, c, d, x, a, b, lead_term = (
            array[unconverged] for array in (active, c, d, x, a, b, lead_term)
        )
    return value


def _map_distinct(function, values):
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.array([function(value) for value in distinct], dtype=float)[inverse]
