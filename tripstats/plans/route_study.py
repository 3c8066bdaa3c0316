"""Analysis of selected routes that processes only those routes' trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tripstats.operators.bootstrap import RESAMPLES
from tripstats.operators.hypotheses import Alternative
from tripstats.operators.replicates import collect_replicates
from tripstats.operators.trips import ROUTE_KEY
from tripstats.plans.bootstraps import (
    correlation_intervals,
    route_bootstraps,
    route_replicates,
)
from tripstats.plans.inputs import Routes, build_route_table, load_route_trips, with_age
from tripstats.plans.slow_trips import (
    count_slow_trips,
    compute_power_curves,
    run_slow_share_tests,
)
from tripstats.plans.stations import station_top_destinations
from tripstats.storage.table import rebuild_table
from tripstats.storage.workspace import Scratch, materialize, new_folder_path


def route_study_run(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    routes: Routes | None = None,
    alternative: Alternative | str = Alternative.LESS,
    confidence: float = 0.95,
    resamples: int = RESAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Run the slow-share test, power analysis and bootstrap for the given routes, by default each origin's busiest.

    Overwrites the tables ``route_slow_share_test``, ``route_power_curve``, ``route_bootstrap_replicates`` and
    ``route_bootstrap_interval``. A route's results do not depend on which other routes are selected. Returns one row
    per route with the main metrics from the stored tables, null where a table has no row for the route.
    """
    store_dir = store_dir or new_folder_path(spark, "study")

    def write_result(name: str, df: DataFrame) -> DataFrame:
        return rebuild_table(f"{store_dir}/{name}", df)

    if routes is None:
        routes = materialize(
            station_top_destinations(spark, data_dir, places=1).select(*ROUTE_KEY)
        )
    with Scratch():
        trips = materialize(
            load_route_trips(spark, data_dir, routes).select(
                "trip_id", "user_id", *ROUTE_KEY, "seconds"
            )
        )
        tests = run_slow_share_tests(
            count_slow_trips(trips), alternative=alternative, confidence=confidence
        )
        tests = write_result("route_slow_share_test", tests)
        curves = write_result(
            "route_power_curve",
            compute_power_curves(tests, alternative=alternative, confidence=confidence),
        )
        bootstraps = materialize(
            route_bootstraps(
                with_age(trips, data_dir, measure_on=trips), resamples, seed
            )
        )
        replicates = collect_replicates(
            write_result("route_bootstrap_replicates", route_replicates(bootstraps)),
            ROUTE_KEY,
        )
        intervals = correlation_intervals(
            bootstraps.drop("replicates").join(replicates, list(ROUTE_KEY)),
            resamples,
            confidence,
        )
        intervals = write_result("route_bootstrap_interval", intervals)
    return (
        build_route_table(spark, routes)
        .join(
            tests.select(*ROUTE_KEY, "n", "slow_trips", "p_value"),
            list(ROUTE_KEY),
            "left",
        )
        .join(
            curves.groupBy(*ROUTE_KEY).agg(
                count("*").cast("int").alias("curve_points")
            ),
            list(ROUTE_KEY),
            "left",
        )
        .join(intervals.withColumnRenamed("n", "n_aged"), list(ROUTE_KEY), "left")
        .fillna({"curve_points": 0})
    )
