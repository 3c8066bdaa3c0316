"""Statistical tests for differences in trip duration by gender and age.

Age bands are split at the trip-weighted deciles of age, so they hold roughly equal numbers of trips and frequent riders
carry more weight. Bands are right-closed, so the minimum age falls outside every band.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dayofweek, get, posexplode, struct, when

from tripstats.functions.dates import is_weekend
from tripstats.functions.durations import in_minutes
from tripstats.operators.anova import level_moments, one_way_anova, tukey_hsd
from tripstats.operators.binning import equal_frequency_breaks, with_bands
from tripstats.operators.hypotheses import Alternative
from tripstats.operators.means import two_sample_moments, welch_from_moments
from tripstats.operators.moments import moments, pool_moments, pooled_moments
from tripstats.operators.quantiles import frequency_table
from tripstats.operators.regression import linear_model
from tripstats.operators.trips import (
    COMPARED_GENDERS,
    ROUTE_KEY,
    filter_timed_trips,
    with_rider_age,
    with_seconds,
)
from tripstats.plans.inputs import (
    load_raw_trips,
    load_origin_trips,
    load_repaired_trips,
    load_rider_ages,
    load_route_trips,
    with_age,
)
from tripstats.storage.workspace import materialize

AGE_BANDS = 10


def gender_duration_test(
    spark: SparkSession,
    data_dir: str,
    alternative: Alternative | str = Alternative.TWO_SIDED,
    confidence: float = 0.95,
) -> DataFrame:
    """Compare mean trip duration between genders with Welch's t-test of M minus F.

    Returns one row: each sample's trip count and mean minutes, ``t_stat``, ``dof``, and the ``p_value`` and confidence
    interval of the difference under ``alternative``. Test results are null if either sample has fewer than two trips or
    both have zero variance.
    """
    return compare_genders(
        filter_timed_trips(load_raw_trips(spark, data_dir)), (), alternative, confidence
    )


def route_gender_duration_tests(
    spark: SparkSession,
    data_dir: str,
    alternative: Alternative | str = Alternative.TWO_SIDED,
    confidence: float = 0.95,
) -> DataFrame:
    """Run ``gender_duration_test`` per route, to control for differences in route choice.

    Returns one row per route that has at least two trips for each gender.
    """
    tests = compare_genders(
        load_route_trips(spark, data_dir), ROUTE_KEY, alternative, confidence
    )
    return tests.filter((col("n_m") >= 2) & (col("n_f") >= 2))


def trips_with_age_band(
    spark: SparkSession, data_dir: str, bands: int = AGE_BANDS
) -> DataFrame:
    """Label each trip with the rider age and age band used by the age comparisons.

    Returns one row per trip with a plausible rider age, with or without a duration: ``age``, ``band_no`` (1 for the
    youngest band) and the ``age_band`` label. There are fewer than ``bands`` bands if one age spans several cut points.
    """
    trips = load_raw_trips(spark, data_dir).select("trip_id", "user_id")
    counts = materialize(
        frequency_table(trips, "user_id").join(
            load_rider_ages(spark, data_dir), "user_id", "left"
        )
    )
    riders = counts.dropna(subset="age")
    banded = with_bands(
        riders.drop("weight"), "age", equal_frequency_breaks(riders, "age", bands)
    )
    return with_rider_age(
        trips, banded.withColumnRenamed("band", "age_band"), measure_on=counts
    )


def age_band_anova(
    spark: SparkSession, data_dir: str, bands: int = AGE_BANDS
) -> DataFrame:
    """Test whether mean trip duration differs across age bands with a one-way ANOVA.

    Returns one row: the number of ``bands``, the count ``n`` of their trips with a duration, the between- and
    within-band sums of squares (in minutes squared) and degrees of freedom, ``f_stat`` and ``p_value``.
    """
    return band_anova(
        band_moments(
            load_raw_trips(spark, data_dir), load_rider_ages(spark, data_dir), bands
        )
    )


def band_anova(band_stats: DataFrame) -> DataFrame:
    """Compute the ``age_band_anova`` result from the output of ``band_moments``."""
    scaled_sums_of_squares = {
        name: col(name) / 60**2 for name in ("ss_between", "ss_within")
    }
    return (
        one_way_anova(band_stats)
        .withColumns(scaled_sums_of_squares)
        .withColumnRenamed("levels", "bands")
    )


def age_band_tukey(
    spark: SparkSession, data_dir: str, bands: int = AGE_BANDS, confidence: float = 0.95
) -> DataFrame:
    """Run Tukey's HSD as a post hoc test for ``age_band_anova``, to find which bands differ.

    Returns one row per pair of bands: ``mean_diff`` in minutes (older minus younger), with a confidence interval and
    ``p_adj``, both adjusted for multiple comparisons across all pairs.
    """
    return band_comparisons(
        band_moments(
            load_raw_trips(spark, data_dir), load_rider_ages(spark, data_dir), bands
        ),
        confidence,
    )


def band_comparisons(band_stats: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Compute the ``age_band_tukey`` result from the output of ``band_moments``."""
    return tukey_hsd(
        band_stats.withColumn("level", struct("band_no", "band")),
        "level",
        (),
        confidence,
    ).select(
        col("level_b.band").alias("older_band"),
        col("level_a.band").alias("younger_band"),
        *map(in_minutes, ("mean_diff", "ci_low", "ci_high")),
        "p_adj",
    )


def station_age_anova(
    spark: SparkSession, data_dir: str, bands: int = AGE_BANDS
) -> DataFrame:
    """Run ``age_band_anova`` per origin station, so that neighbourhood doesn't confound the effect of age.

    All stations share the bands computed from the full trip log. Returns one row per station: the trip count ``n``, the
    number of ``bands`` present, ``f_stat`` and ``p_value``. The last two are null if there is only one band or no
    within-band variance.
    """
    band_stats = band_moments(
        load_repaired_trips(spark, data_dir),
        load_rider_ages(spark, data_dir),
        bands,
        ["origin_id"],
    )
    return one_way_anova(band_stats.dropna(subset="origin_id"), ["origin_id"]).select(
        "origin_id", "n", col("levels").alias("bands"), "f_stat", "p_value"
    )


def station_weekday_duration_tukey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean trip duration between days of the week at each origin station with Tukey's HSD.

    Returns one row per origin station and pair of weekdays: ``mean_diff`` in minutes (later minus earlier weekday),
    with a 95% confidence interval and ``p_adj``, both adjusted for multiple comparisons within the station.
    """
    trips = load_origin_trips(spark, data_dir).withColumn(
        "weekday", dayofweek("start_ts")
    )
    return tukey_hsd(
        level_moments(trips, "seconds", "weekday", ["origin_id"]),
        "weekday",
        ["origin_id"],
    ).select(
        "origin_id",
        col("level_a").alias("weekday_a"),
        col("level_b").alias("weekday_b"),
        *map(in_minutes, ("mean_diff", "ci_low", "ci_high")),
        "p_adj",
    )


def duration_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of trip minutes on age and indicators for gender, weekend and round trip.

    Uses the ``n`` trips with a duration, gender M or F, and a plausible age. Returns one row per ``term``, with its
    ``coefficient``, ``std_error`` and the model's ``r_squared``. These are null if the fit isn't unique, the durations
    are constant, or there are no residual degrees of freedom.
    """
    trips = filter_timed_trips(
        with_age(
            load_raw_trips(spark, data_dir).filter(
                col("gender").isin(*COMPARED_GENDERS)
            ),
            data_dir,
        )
    )
    terms = {
        "age": col("age"),
        "female": col("gender") == "F",
        "weekend": is_weekend("start_ts"),
        "round_trip": col("origin_name") == col("dest_name"),
    }
    fit = linear_model(trips, in_minutes("seconds"), terms).select(
        "*", posexplode("terms").alias("index", "term")
    )
    is_valid_fit = col("r_squared").isNotNull() & col("std_errors").isNotNull()
    return fit.select(
        "term",
        when(is_valid_fit, get("coefficients", "index")).alias("coefficient"),
        when(is_valid_fit, get("std_errors", "index")).alias("std_error"),
        "n",
        when(is_valid_fit, col("r_squared")).alias("r_squared"),
    )


def compare_genders(
    trips: DataFrame,
    by: Sequence[str] = (),
    alternative: Alternative | str = Alternative.TWO_SIDED,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute the ``gender_duration_test`` result for each ``by`` group. ``trips`` must have a ``seconds`` column."""
    eligible = trips.filter(col("gender").isin(*COMPARED_GENDERS))
    return gender_test_from_moments(
        two_sample_moments(eligible, "seconds", col("gender") == "M", by),
        alternative,
        confidence,
    )


def gender_test_from_moments(
    sample_moments: DataFrame,
    alternative: Alternative | str = Alternative.TWO_SIDED,
    confidence: float = 0.95,
) -> DataFrame:
    """Replace ``x_moments`` (M) and ``y_moments`` (F), given in seconds, with Welch's t-test results in minutes."""
    return welch_from_moments(sample_moments, alternative, confidence).select(
        *sample_moments.drop("x_moments", "y_moments").columns,
        col("n_x").alias("n_m"),
        col("n_y").alias("n_f"),
        in_minutes("mean_x").alias("mean_m"),
        in_minutes("mean_y").alias("mean_f"),
        "t_stat",
        "dof",
        "p_value",
        in_minutes("ci_low"),
        in_minutes("ci_high"),
    )


def band_moments(
    trips: DataFrame, ages: DataFrame, bands: int = AGE_BANDS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the moments of ``seconds`` per group and age band in a single scan of the trip log.

    Trips are pre-aggregated by group and rider before the join with ``ages``, then rolled up by group and age. That
    table provides both the bin edges, which also count trips without a duration, and the moments of each band.
    """
    riders = with_seconds(trips).groupBy(*by, "user_id")
    riders = riders.agg(
        count("*").alias("weight"), moments("seconds").alias("moments")
    ).join(ages, "user_id")
    agg_exprs = F.sum("weight").alias("weight"), pooled_moments(col("moments")).alias(
        "moments"
    )
    by_age = materialize(riders.groupBy(*by, "age").agg(*agg_exprs))
    banded = with_bands(
        by_age, "age", equal_frequency_breaks(by_age, "age", bands)
    ).dropna(subset="band_no")
    return pool_moments(banded, [*by, "band_no", "band"])
