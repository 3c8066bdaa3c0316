"""Per-route hypothesis tests on the share of slow trips, to assess whether riders go directly to their destination."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit, sequence

from tripstats.functions.dates import is_weekend
from tripstats.operators.hypotheses import Alternative, adjust_false_discoveries
from tripstats.operators.proportions import (
    binomial_test,
    count_successes,
    proportion_power,
)
from tripstats.operators.regression import logistic_model
from tripstats.operators.trips import (
    COORDINATES,
    ROUTE_KEY,
    filter_one_way_trips,
    with_seconds,
)
from tripstats.plans.inputs import (
    Routes,
    load_repaired_trips,
    load_road_distances,
    load_route_trips,
)
from tripstats.storage.workspace import materialize

# A trip is slow if it takes longer than SLOW_MINUTES. A route is direct if its share of slow trips is below SLOW_SHARE.
SLOW_MINUTES = 15
SLOW_SHARE = 0.2
# Lowest true share of slow trips evaluated in power curves, in thousandths.
MIN_PERMILLE = 50


def route_slow_share_test(
    spark: SparkSession,
    data_dir: str,
    slow_minutes: float = SLOW_MINUTES,
    slow_share: float = SLOW_SHARE,
    alternative: Alternative | str = Alternative.LESS,
    confidence: float = 0.95,
    routes: Routes | None = None,
) -> DataFrame:
    """Test whether each route's share of slow trips is below ``slow_share``.

    Returns one row per route, with no minimum sample size: ``n``, the ``slow_trips`` over ``slow_minutes`` and their
    share, the exact binomial ``p_value``, and the Clopper-Pearson interval, by default from 0 to ``ci_high``.
    """
    counts = count_slow_trips(load_route_trips(spark, data_dir, routes), slow_minutes)
    return run_slow_share_tests(counts, slow_share, alternative, confidence)


def route_slow_share_two_sided(
    spark: SparkSession,
    data_dir: str,
    slow_minutes: float = SLOW_MINUTES,
    slow_share: float = SLOW_SHARE,
    confidence: float = 0.95,
) -> DataFrame:
    """Test whether each route's share of slow trips differs from ``slow_share``, and whether it is greater.

    Returns the rows of ``route_slow_share_test`` once for each ``alternative``: ``two-sided`` and ``greater``.
    """
    counts = materialize(
        count_slow_trips(load_route_trips(spark, data_dir), slow_minutes)
    )

    def run_tests(alternative: Alternative) -> DataFrame:
        labelled_counts = counts.select(
            *ROUTE_KEY, lit(alternative.value).alias("alternative"), "n", "successes"
        )
        return run_slow_share_tests(
            labelled_counts, slow_share, alternative, confidence
        )

    return run_tests(Alternative.TWO_SIDED).union(run_tests(Alternative.GREATER))


def route_slow_share_discoveries(
    spark: SparkSession, data_dir: str, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Identify direct routes, correcting for multiple testing across routes.

    Returns each route's ``p_value`` from ``route_slow_share_test`` with its Benjamini-Hochberg ``q_value``. Among the
    routes flagged as ``discovered``, the expected share of false positives is at most ``false_discovery_rate``.
    """
    tests = route_slow_share_test(spark, data_dir).select(
        *ROUTE_KEY, "n", "slow_trips", "p_value"
    )
    return adjust_false_discoveries(
        tests, rate=false_discovery_rate, spread_by=ROUTE_KEY
    )


def route_power_curve(
    spark: SparkSession,
    data_dir: str,
    slow_share: float = SLOW_SHARE,
    least_permille: int = MIN_PERMILLE,
    alternative: Alternative | str = Alternative.LESS,
    confidence: float = 0.95,
    routes: Routes | None = None,
) -> DataFrame:
    """Compute the statistical power of ``route_slow_share_test`` at each route's sample size.

    Returns one row per route and assumed true share of slow trips, in thousandths from ``least_permille`` up to
    ``slow_share``: the route's ``n``, Cohen's ``effect_size``, and ``test_power``, the probability of a significant
    result at level ``1 - confidence``.
    """
    counts = (
        load_route_trips(spark, data_dir, routes)
        .groupBy(*ROUTE_KEY)
        .agg(count("*").alias("n"))
    )
    return compute_power_curves(
        counts, slow_share, least_permille, alternative, confidence
    )


def slow_trip_model(
    spark: SparkSession,
    data_dir: str,
    slow_minutes: float = SLOW_MINUTES,
    distances_dir: str | None = None,
) -> DataFrame:
    """Model slow trips by distance and a weekend indicator, since long routes are slow even without detours.

    Fits a logistic regression on the ``n`` one-way trips with a positive speed. Returns one row per ``term``
    (``intercept``, ``km``, ``weekend``) with its ``coefficient`` in log odds and the model's mean ``log_loss``; both
    are null if there is no unique finite fit.
    """
    trips = with_seconds(
        filter_one_way_trips(load_repaired_trips(spark, data_dir))
    ).filter(col("seconds") > 0)
    is_slow = col("seconds") > slow_minutes * 60
    counts = trips.groupBy(
        *COORDINATES, is_weekend("start_ts").alias("weekend"), is_slow.alias("slow")
    ).count()
    distances = load_road_distances(spark, data_dir, distances_dir).filter(
        col("metres") > 0
    )
    model_input = counts.join(distances, list(COORDINATES))
    return logistic_model(
        model_input,
        col("slow"),
        {"km": col("metres") / 1000, "weekend": col("weekend")},
        "count",
    )


def count_slow_trips(trips: DataFrame, slow_minutes: float = SLOW_MINUTES) -> DataFrame:
    """Count timed trips (``n``) and slow trips (``successes``) per route, from a batch or streaming DataFrame."""
    return count_successes(trips, col("seconds") > slow_minutes * 60, ROUTE_KEY)


def run_slow_share_tests(
    counts: DataFrame,
    slow_share: float = SLOW_SHARE,
    alternative: Alternative | str = Alternative.LESS,
    confidence: float = 0.95,
) -> DataFrame:
    """Run a binomial test on each row returned by ``count_slow_trips``."""
    tests = binomial_test(counts, slow_share, alternative, confidence)
    return tests.withColumnsRenamed({"successes": "slow_trips", "share": "slow_share"})


def compute_power_curves(
    counts: DataFrame,
    slow_share: float = SLOW_SHARE,
    least_permille: int = MIN_PERMILLE,
    alternative: Alternative | str = Alternative.LESS,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute the ``route_power_curve`` output from per-route trip counts ``n``."""
    shares = sequence(lit(least_permille), lit(round(slow_share * 1000)))
    share_grid = counts.select(*ROUTE_KEY, explode(shares).alias("share_permille"), "n")
    curves = proportion_power(
        share_grid,
        col("share_permille") / 1000,
        slow_share,
        alternative,
        1 - confidence,
    )
    return curves.withColumnRenamed("power", "test_power")
