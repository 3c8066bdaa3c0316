"""Station metadata, station usage, and the effect of a transit line opening on usage.

A trip is counted once per distinct station among its origin and destination, on its start date.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    dayofweek,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    struct,
    trunc,
    when,
)

from tripstats.functions.dates import is_weekend, year_month
from tripstats.operators.columns import is_missing
from tripstats.operators.hypotheses import Alternative
from tripstats.operators.joins import attach_summary, join_lookup
from tripstats.operators.keys import top_values
from tripstats.operators.means import (
    mean_interval,
    two_sample_moments,
    welch_from_moments,
    welch_test,
)
from tripstats.operators.moments import pad_with_zeros
from tripstats.operators.proximity import find_neighbours_within
from tripstats.operators.regression import linear_model
from tripstats.operators.trips import (
    TRIP_ENDS,
    ROUTE_KEY,
    station_visits,
    trip_date,
    explode_trip_ends,
    with_holiday_flag,
    exclude_holidays,
)
from tripstats.plans.inputs import load_holidays, load_raw_trips, load_repaired_trips
from tripstats.storage.workspace import materialize

# Opening date of the transit line. The date itself belongs to the "after" period.
OPENING_DATE = date(2018, 5, 17)
# HyperLogLog sketches of riders use 2^14 registers, for a standard error of 0.8%.
SKETCH_PRECISION = 14

_BEFORE_AFTER_RENAMES = {
    "n_y": "days_before",
    "n_x": "days_after",
    "mean_y": "mean_before",
    "mean_x": "mean_after",
}


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the station list from the repaired trip log, since there is no master list.

    Returns one row per ``station_id``, with the name, position and address from its latest occurrence as a trip end,
    and its occurrence count (``sightings``). If ``distinct_names`` or ``distinct_positions`` exceeds 1, the station
    was renamed, moved or mislabelled.
    """
    trip_ends = explode_trip_ends(
        load_repaired_trips(spark, data_dir), ["id", "name", "lat", "lon", "address"]
    ).dropna(subset="id")
    recency_key = struct("start_ts", "trip_id", col("trip_end") == "dest", "address")
    variants = trip_ends.groupBy("id", "name", "lat", "lon").agg(
        count("*").alias("sightings"), F.max(recency_key).alias("seen")
    )
    position = when(
        ~is_missing(variants, "lat") & ~is_missing(variants, "lon"),
        struct("lat", "lon"),
    )
    stations = variants.groupBy(col("id").alias("station_id")).agg(
        F.max(struct("seen", col("name").alias("station_name"), "lat", "lon")).alias(
            "last"
        ),
        F.sum("sightings").alias("sightings"),
        count_distinct("name").alias("distinct_names"),
        count_distinct(position).alias("distinct_positions"),
    )
    return stations.select(
        "station_id",
        "last.station_name",
        "last.lat",
        "last.lon",
        "last.seen.address",
        "sightings",
        "distinct_names",
        "distinct_positions",
    )


def station_top_destinations(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Rank the most frequent destinations from each station, to identify routes for further analysis.

    Returns up to ``places`` rows per origin, ranked by ``dest_rank`` with ties broken by lowest id. ``origin_share`` is
    the destination's fraction of all trips from that origin to other known stations.
    """
    trips = load_repaired_trips(spark, data_dir).filter(
        col("origin_id") != col("dest_id")
    )
    top_destinations = top_values(trips, "dest_id", ["origin_id"], places)
    return top_destinations.withColumnsRenamed(
        {"rank": "dest_rank", "count": "trip_count", "share": "origin_share"}
    )


def station_daily_usage(
    spark: SparkSession, data_dir: str, opening: date = OPENING_DATE
) -> DataFrame:
    """Count daily trips per station, for plots and tests around the opening date.

    Returns one row per station and day with trips: ``trip_count`` and ``after_opening``, which is 1 on or after
    ``opening`` and 0 otherwise.
    """
    daily_counts = count_station_days(load_repaired_trips(spark, data_dir))
    return daily_counts.withColumn(
        "after_opening", (col("trip_date") >= opening).cast("int")
    )


def count_station_days(repaired_trips: DataFrame) -> DataFrame:
    """Aggregate repaired trips into a ``trip_count`` per ``station_id`` and ``trip_date``."""
    return (
        station_visits(repaired_trips)
        .groupBy("station_id", trip_date())
        .agg(count("*").alias("trip_count"))
    )


def station_weekday_intervals(
    spark: SparkSession, data_dir: str, confidence: float = 0.95
) -> DataFrame:
    """Estimate mean daily trips by station and weekday, to distinguish commuter stations from leisure stations.

    Returns one row per station and weekday, aggregated over the ``n_days`` non-holiday days with trips: ``mean_trips``
    and its Student's t confidence interval, which is null for a single day or constant counts.
    """
    daily_counts = exclude_holidays(
        station_daily_usage(spark, data_dir), load_holidays(spark, data_dir)
    )
    daily_counts = daily_counts.withColumn("weekday", dayofweek("trip_date"))
    intervals = mean_interval(
        daily_counts, "trip_count", ["station_id", "weekday"], confidence
    )
    return intervals.withColumnsRenamed({"n": "n_days", "mean": "mean_trips"})


def station_before_after_test(
    spark: SparkSession,
    data_dir: str,
    opening: date = OPENING_DATE,
    alternative: Alternative | str = Alternative.TWO_SIDED,
    confidence: float = 0.95,
) -> DataFrame:
    """Run Welch's t-test on each station's change in daily trips since the opening (after minus before).

    Returns one row per station: the number of days with trips and their mean count in each period, ``t_stat``, ``dof``,
    the one-sided (increase) and two-sided p-values, and the confidence interval of the difference, which
    ``alternative`` can make one-sided. Test results are null if either period has fewer than two days or both have
    zero variance.
    """
    return run_before_after_tests(
        count_station_days(load_repaired_trips(spark, data_dir)),
        opening,
        alternative,
        confidence,
    )


def run_before_after_tests(
    daily_counts: DataFrame,
    opening: date = OPENING_DATE,
    alternative: Alternative | str = Alternative.TWO_SIDED,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute ``station_before_after_test`` from the output of ``count_station_days``."""
    return _compare_before_after(
        daily_counts, ["station_id"], opening, alternative, confidence
    ).select(
        "station_id",
        *_BEFORE_AFTER_RENAMES.values(),
        "t_stat",
        "dof",
        "p_greater",
        "p_two_sided",
        "ci_low",
        "ci_high",
    )


def area_opening_effect(
    spark: SparkSession,
    data_dir: str,
    opening: date = OPENING_DATE,
    radius_metres: float = 500,
    alternative: Alternative | str = Alternative.GREATER,
    confidence: float = 0.95,
) -> DataFrame:
    """Estimate a lower bound on the increase in daily usage since the opening, per station and surrounding area.

    The area result shows whether a station only drew riders from its neighbours. Returns one row per station and
    ``scope`` (``station`` or ``area``): the number of ``stations`` covered, the days with trips and their mean count in
    each period, and the ``p_value`` and lower bound ``ci_low`` from Welch's t-test. Other alternatives add ``ci_high``.
    A trip is counted once per area, even if it both starts and ends there.
    """
    locations = materialize(
        station_directory(spark, data_dir).select("station_id", "lat", "lon")
    )
    self_pairs = locations.select("station_id", col("station_id").alias("neighbour"))
    memberships = self_pairs.withColumn("scope", lit("station")).union(
        self_pairs.union(
            find_neighbours_within(locations, "station_id", radius_metres)
        ).withColumn("scope", lit("area"))
    )
    memberships = memberships.withColumn(
        "stations", count("*").over(Window.partitionBy("station_id", "scope"))
    )
    area_key = ["station_id", "scope", "stations"]
    area_lookup = materialize(
        memberships.groupBy("neighbour").agg(collect_list(struct(*area_key)))
    )

    # Pre-aggregate to one row per route and day before exploding to every area that contains either end.
    routes = materialize(
        load_repaired_trips(spark, data_dir).groupBy(*ROUTE_KEY, trip_date()).count()
    )
    for end in TRIP_ENDS:
        routes = join_lookup(
            routes,
            area_lookup.toDF(f"{end}_id", f"{end}_areas"),
            [f"{end}_id"],
            spread_by=ROUTE_KEY,
        )
    areas = array_union(*(coalesce(f"{end}_areas", array()) for end in TRIP_ENDS))
    by_area_day = routes.select("trip_date", "count", inline(areas)).groupBy(
        *area_key, "trip_date"
    )
    results = _compare_before_after(
        by_area_day.agg(F.sum("count").alias("trip_count")),
        area_key,
        opening,
        alternative,
        confidence,
    )
    ci_columns = (
        ["ci_low"]
        if Alternative(alternative) is Alternative.GREATER
        else ["ci_low", "ci_high"]
    )
    return results.select(
        *area_key, *_BEFORE_AFTER_RENAMES.values(), "p_value", *ci_columns
    )


def station_share_before_after(
    spark: SparkSession, data_dir: str, opening: date = OPENING_DATE
) -> DataFrame:
    """Test whether each station's share of network trips changed after the opening.

    Comparing the daily *share* of all trips controls for network-wide growth. Returns the mean share before and after,
    and Welch's two-sided t-test. Every day with any trip is included, with a share of 0 for unused stations. The zeros
    are added to the moments directly, which avoids generating a row for every station and day.
    """
    is_after = col("trip_date") >= opening
    daily_totals = materialize(
        load_raw_trips(spark, data_dir)
        .groupBy(trip_date())
        .agg(count("*").alias("all_trips"))
    )
    shares = join_lookup(
        station_daily_usage(spark, data_dir, opening), daily_totals, ["trip_date"]
    )
    moments = two_sample_moments(
        shares, col("trip_count") / col("all_trips"), is_after, ["station_id"]
    )
    period_lengths = daily_totals.agg(
        count_if(is_after).alias("days_after"), count_if(~is_after).alias("days_before")
    )
    padded_moments = {
        "x_moments": pad_with_zeros(col("x_moments"), col("days_after")),
        "y_moments": pad_with_zeros(col("y_moments"), col("days_before")),
    }
    return welch_from_moments(
        attach_summary(moments, period_lengths).withColumns(padded_moments)
    ).select(
        "station_id",
        col("mean_y").alias("share_before"),
        col("mean_x").alias("share_after"),
        "t_stat",
        "dof",
        "p_value",
    )


def station_usage_model(
    spark: SparkSession, data_dir: str, opening: date = OPENING_DATE
) -> DataFrame:
    """Estimate the opening's effect on each station, controlling for weekends and holidays.

    Returns one row per station: the least-squares coefficients for daily trips over its ``n_days`` with trips, and the
    ``rmse``. Magnitudes below 1e-6 are reported as 0. A station with no days in some category, such as one that opened
    later, has no unique fit and gets nulls.
    """
    daily_counts = with_holiday_flag(
        station_daily_usage(spark, data_dir, opening), load_holidays(spark, data_dir)
    )
    terms = {
        "weekend": is_weekend("trip_date"),
        "holiday": col("is_holiday"),
        "opening": col("after_opening"),
    }
    names = ["intercept", *(f"{term}_effect" for term in terms)]
    estimates = {
        name: col("coefficients")[index] for index, name in enumerate(names)
    } | {"rmse": col("rmse")}
    return linear_model(daily_counts, "trip_count", terms, ["station_id"]).select(
        "station_id",
        col("n").alias("n_days"),
        *(
            when(F.abs(value) < 1e-6, 0.0).otherwise(value).alias(name)
            for name, value in estimates.items()
        ),
    )


def approx_station_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct riders per station without shuffling every station-rider pair.

    Returns one row per station and ``trip_period`` (a month or ``all``): the exact ``trip_count`` and the distinct
    ``riders``, estimated to about 1% with HyperLogLog. The estimate for ``all`` merges the monthly sketches.
    """
    visits = station_visits(load_repaired_trips(spark, data_dir))
    monthly_sketches = visits.groupBy(
        "station_id", trunc(trip_date(), "month").alias("month")
    ).agg(
        count("*").alias("trip_count"),
        hll_sketch_agg("user_id", SKETCH_PRECISION).alias("sketch"),
    )
    periods = monthly_sketches.withColumn(
        "trip_period", explode(array(year_month("month"), lit("all")))
    )
    trip_count = F.sum("trip_count")
    rider_count = least(hll_sketch_estimate(hll_union_agg("sketch")), trip_count)
    return periods.groupBy("station_id", "trip_period").agg(
        trip_count.alias("trip_count"), rider_count.alias("riders")
    )


def _compare_before_after(
    daily_counts: DataFrame,
    by: list[str],
    opening: date,
    alternative: Alternative | str,
    confidence: float,
) -> DataFrame:
    results = welch_test(
        daily_counts,
        "trip_count",
        col("trip_date") >= opening,
        by,
        alternative,
        confidence,
    )
    return results.withColumnsRenamed(_BEFORE_AFTER_RENAMES)
