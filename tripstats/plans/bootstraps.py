"""Bootstrap inference for statistics with no practical closed form, mainly the rider age and duration correlation.

Given the same seed, all route jobs use the same replicates. They cover routes where both age and duration vary,
optionally restricted to ``routes``. Confidence intervals are controlled by ``alternative`` and ``confidence``.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, zeroifnull

from tripstats.functions.aggregates import correlation
from tripstats.functions.durations import in_minutes
from tripstats.functions.routing import speed_kmh
from tripstats.numerics.resampling import weighted_median
from tripstats.operators.bootstrap import (
    RESAMPLES,
    bootstrap_aggregate,
    bootstrap_correlation,
    bootstrap_statistic,
)
from tripstats.operators.hypotheses import Alternative
from tripstats.operators.replicates import (
    percentile_interval,
    replicate_density,
    replicate_histogram,
    explode_replicates,
)
from tripstats.operators.trips import COMPARED_GENDERS, ROUTE_KEY, filter_timed_trips
from tripstats.plans.inputs import (
    Routes,
    load_raw_trips,
    load_trips_with_speed,
    load_repaired_trips,
    load_route_trips,
    with_age,
)
from tripstats.storage.table import StoredTable
from tripstats.storage.workspace import Scratch, store_path


def route_age_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen routes for a correlation between rider age and trip duration, without the cost of resampling.

    Returns one row per route: the count ``n`` of trips with a duration and a plausible age, and their Pearson
    ``correlation``, which is null unless both variables vary.
    """
    trips = with_age(load_route_trips(spark, data_dir), data_dir)
    return trips.groupBy(*ROUTE_KEY).agg(
        count("*").alias("n"), correlation("age", "seconds").alias("correlation")
    )


def route_bootstrap_interval(
    spark: SparkSession,
    data_dir: str,
    resamples: int = RESAMPLES,
    seed: int = 0,
    alternative: Alternative | str = Alternative.TWO_SIDED,
    confidence: float = 0.95,
    routes: Routes | None = None,
) -> DataFrame:
    """Bootstrap a confidence interval for the age-duration correlation on each route.

    Returns one row per route: the trip count ``n``, the exact ``correlation``, the number of ``replicates`` in which it
    is defined, and their percentile interval. An interval that excludes 0 indicates a significant correlation.
    """
    bootstraps = _route_bootstraps(spark, data_dir, routes, resamples, seed)
    return correlation_intervals(bootstraps, resamples, confidence, alternative)


def route_bootstrap_replicates(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    resamples: int = RESAMPLES,
    seed: int = 0,
    routes: Routes | None = None,
) -> DataFrame:
    """Write the replicates behind the route intervals to the ``route_replicates`` table for custom analysis.

    Returns one row per route and ``replicate``: the route's ``n``, and the resample's correlation as ``statistic``,
    which is null if age or duration is constant in that resample.
    """
    table = StoredTable(spark, store_path(spark, store_dir, "route_replicates"))
    with Scratch():
        table.replace(
            route_replicates(
                _route_bootstraps(spark, data_dir, routes, resamples, seed)
            )
        )
    return table.read()


def route_bootstrap_histogram(
    spark: SparkSession,
    data_dir: str,
    bin_width: float = 0.008,
    resamples: int = RESAMPLES,
    seed: int = 0,
    routes: Routes | None = None,
) -> DataFrame:
    """Compute a histogram of each route's replicates, to show skewness or multimodality that an interval hides.

    All routes share the same bins from -1 to 1, centred on ``bin_no * bin_width``. Each bin has a ``replicates`` count
    and a ``density``, normalised so that the route's histogram has area 1.
    """
    histogram = replicate_histogram(
        _route_bootstraps(spark, data_dir, routes, resamples, seed), bin_width, -1, 1
    )
    return histogram.select(
        *ROUTE_KEY, "bin_no", col("count").alias("replicates"), "density"
    )


def route_bootstrap_density(
    spark: SparkSession,
    data_dir: str,
    resamples: int = RESAMPLES,
    seed: int = 0,
    routes: Routes | None = None,
) -> DataFrame:
    """Compute a kernel density estimate to overlay on each route's ``route_bootstrap_histogram``.

    Returns 512 points ``x`` spanning each route's replicates, with the Gaussian kernel ``density`` and the
    ``bandwidth`` used. The density is null if the replicates are constant.
    """
    return replicate_density(
        _route_bootstraps(spark, data_dir, routes, resamples, seed).select(
            *ROUTE_KEY, "replicates"
        )
    )


def network_bootstrap_interval(
    spark: SparkSession,
    data_dir: str,
    resamples: int = RESAMPLES,
    seed: int = 0,
    alternative: Alternative | str = Alternative.TWO_SIDED,
    confidence: float = 0.95,
) -> DataFrame:
    """Bootstrap a confidence interval for the age-duration correlation across all trips, regardless of route.

    Returns one row: ``n``, the exact ``correlation``, and the ``std_error`` and percentile interval of its replicates.
    Trips are resampled in shards, so no task holds the full log. All columns except ``n`` are null unless both
    variables vary.
    """
    trips = with_age(filter_timed_trips(load_raw_trips(spark, data_dir)), data_dir)
    bootstrap = bootstrap_correlation(trips, "age", "seconds", (), resamples, seed)
    interval = percentile_interval(bootstrap, confidence, alternative, resamples)
    # The global aggregate returns one row even when there are no usable trips and therefore no group.
    return interval.agg(
        zeroifnull(first("n")).alias("n"),
        first("estimate").alias("correlation"),
        *(first(name).alias(name) for name in ("std_error", "ci_low", "ci_high")),
    )


def bootstrap_custom_statistic(
    spark: SparkSession,
    data_dir: str,
    statistic: Callable[[np.ndarray, np.ndarray], np.ndarray] = weighted_median,
    by: Sequence[str] = ("origin_id",),
    resamples: int = RESAMPLES,
    seed: int = 0,
    alternative: Alternative | str = Alternative.TWO_SIDED,
    confidence: float = 0.95,
    aggregate: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Bootstrap a confidence interval for any statistic of trip minutes, by default the median per origin station.

    See ``bootstrap_statistic`` for how ``statistic(minutes, counts)`` is called. If given, ``aggregate(weight)`` is
    used instead: a Spark aggregate over any trip columns (see ``bootstrap_aggregate``), which never collects a group
    into a single task. Returns one row per ``by`` group with no null key: the count ``n`` of trips with a duration, the
    exact ``estimate``, and its percentile interval.
    """
    trips = (
        filter_timed_trips(load_repaired_trips(spark, data_dir))
        .withColumn("minutes", in_minutes("seconds"))
        .dropna(subset=list(by))
    )
    if aggregate is None:
        bootstraps = bootstrap_statistic(
            trips, "minutes", statistic, by, resamples, seed
        )
    else:
        bootstraps = bootstrap_aggregate(
            trips, aggregate, ["trip_id"], by, resamples, seed
        )
    intervals = percentile_interval(bootstraps, confidence, alternative, resamples)
    return intervals.select(*by, "n", "estimate", "ci_low", "ci_high")


def gender_speed_bootstrap(
    spark: SparkSession,
    data_dir: str,
    resamples: int = RESAMPLES,
    seed: int = 0,
    alternative: Alternative | str = Alternative.TWO_SIDED,
    confidence: float = 0.95,
    distances_dir: str | None = None,
) -> DataFrame:
    """Bootstrap a confidence interval for the mean speed of genders M and F, a ratio that has no t interval.

    Trips by the same rider are correlated, so this is a cluster bootstrap over riders; resampling trips would make the
    interval too narrow. Returns one row per gender: ``riders``, and ``weighted_kmh`` with its ``std_error`` and
    percentile interval.
    """
    trips = load_trips_with_speed(spark, data_dir, distances_dir)
    trips = trips.filter(col("gender").isin(*COMPARED_GENDERS) & (col("kmh") > 0))
    riders = trips.groupBy("gender", "user_id").agg(
        F.sum("metres").alias("metres"), F.sum("seconds").alias("seconds")
    )

    def mean_speed(weight: Column) -> Column:
        return speed_kmh(
            F.sum(weight * col("metres")), in_minutes(F.sum(weight * col("seconds")))
        )

    bootstraps = bootstrap_aggregate(
        riders, mean_speed, ["user_id"], ["gender"], resamples, seed
    )
    return percentile_interval(bootstraps, confidence, alternative, resamples).select(
        "gender",
        col("n").alias("riders"),
        col("estimate").alias("weighted_kmh"),
        "std_error",
        "ci_low",
        "ci_high",
    )


def route_bootstraps(
    trips_with_age: DataFrame, resamples: int = RESAMPLES, seed: int = 0
) -> DataFrame:
    """Bootstrap the correlation of ``age`` and ``seconds`` on each route where both vary."""
    return bootstrap_correlation(
        trips_with_age, "age", "seconds", ROUTE_KEY, resamples, seed, varying_only=True
    )


def route_replicates(bootstraps: DataFrame) -> DataFrame:
    """Explode the output of ``route_bootstraps`` into the ``route_bootstrap_replicates`` result."""
    return explode_replicates(bootstraps).select(
        *ROUTE_KEY, "replicate", "n", "statistic"
    )


def correlation_intervals(
    bootstraps: DataFrame,
    resamples: int = RESAMPLES,
    confidence: float = 0.95,
    alternative: Alternative | str = Alternative.TWO_SIDED,
) -> DataFrame:
    """Compute the ``route_bootstrap_interval`` result from the output of ``route_bootstraps``."""
    intervals = percentile_interval(bootstraps, confidence, alternative, resamples)
    return intervals.select(
        *ROUTE_KEY,
        "n",
        col("estimate").alias("correlation"),
        "replicates",
        "ci_low",
        "ci_high",
    )


def _route_bootstraps(
    spark: SparkSession, data_dir: str, routes: Routes | None, resamples: int, seed: int
) -> DataFrame:
    trips = load_route_trips(spark, data_dir, routes)
    return route_bootstraps(
        with_age(trips, data_dir, None if routes is None else trips), resamples, seed
    )
