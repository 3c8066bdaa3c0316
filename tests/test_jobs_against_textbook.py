"""Check the statistical inference jobs against textbook formulas applied to the collected rows."""

import math
from collections import Counter
from fractions import Fraction
from itertools import combinations
from operator import itemgetter
from statistics import NormalDist

import numpy as np
import pytest

from tests.support import textbook
from tests.support.compare import assert_same_rows
from tests.support.textbook import (
    anova,
    group_values,
    mean,
    quantile,
    t_interval,
    tukey,
    welch_t_test,
)
from tripstats.definitions import get_job_sql

ROUTE_KEYS = ("origin_id", "dest_id")
GET_MINUTES = itemgetter("minutes")
IS_HOLIDAY_SQL = "trip_date IN (SELECT holiday_date FROM holidays)"
DAILY_COUNTS_SQL = f"""
    SELECT weekday, dayname(trip_date) AS weekday_name, {IS_HOLIDAY_SQL} AS holiday,
        count(*) AS trips, count(DISTINCT user_id) AS riders
    FROM parsed_trips GROUP BY trip_date, weekday"""
STATION_DAILY_COUNTS_SQL = f"""
    SELECT station_id, trip_date, dayofweek(trip_date) + 1 AS weekday, {IS_HOLIDAY_SQL} AS holiday,
        trip_date >= DATE '2018-05-17' AS opened, count(*) AS trips
    FROM station_visits GROUP BY station_id, trip_date"""
SLOW_COUNTS_SQL = """
    SELECT origin_id, dest_id, count(*) AS n, count(*) FILTER (minutes > 15) AS slow_trips
    FROM route_trips GROUP BY ALL"""
BANDED_TRIPS_SQL = "SELECT origin_id, band_no, age_band, minutes FROM banded_trips WHERE band_no + minutes IS NOT NULL"
INSERTED_ROWS_SQL = """
    WITH lines AS (
        SELECT file_name, line_no, map(list(column_name), list(if(readable, raw_value, NULL))) AS v
        FROM trip_cells GROUP BY ALL
    ), firsts AS (
        SELECT v, v['user_id']::BIGINT AS rider, v['start_ts']::TIMESTAMP AS start, v['origin_name'] AS name,
            string_split(nullif(regexp_extract(v['duration_text'], '[0-9]{2}(:[0-9]{2}){2}'), ''), ':')::INT[] AS clock
        FROM lines WHERE rider IS NOT NULL AND start IS NOT NULL AND name IS NOT NULL AND v['dest_name'] IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY rider, start, name ORDER BY file_name, line_no) = 1
    )
    SELECT coalesce(o.station_id, v['origin_id']::BIGINT) AS origin_id,
        coalesce(d.station_id, v['dest_id']::BIGINT) AS dest_id,
        v['gender'] AS gender, start::DATE AS trip_date, (3600 * clock[1] + 60 * clock[2] + clock[3]) / 60 AS minutes
    FROM firsts
    ANTI JOIN trips ON rider = user_id AND start = start_ts AND name = trim(origin_name, ' ')
    LEFT JOIN station_fixes o ON o.station_name = name LEFT JOIN station_fixes d ON d.station_name = v['dest_name']"""

EXPECTED = {}


def expected(rows):
    EXPECTED[rows.__name__] = rows
    return rows


def select_fields(record, *names):
    return {name: record[name] for name in names}


def overlap(a, b):
    a, b = t_interval(a), t_interval(b)
    if a["ci_low"] is None or b["ci_low"] is None:
        return None
    return max(a["ci_low"], b["ci_low"]) <= min(a["ci_high"], b["ci_high"])


def compute_daily_intervals(daily_rows, keys, metric):
    for key, counts in sorted(
        group_values(daily_rows, keys, itemgetter(metric)).items(), reverse=True
    ):
        yield {
            **dict(zip(keys, key)),
            "n_days": len(counts),
            f"mean_{metric}": mean(counts),
            **t_interval(counts),
        }


def group_counts_by_weekday(daily_rows):
    return {
        weekday: counts
        for (weekday,), counts in group_values(
            daily_rows, ["weekday"], itemgetter("trips")
        ).items()
    }


def exclude_holidays(daily_rows):
    return [row for row in daily_rows if not row["holiday"]]


@expected
def weekday_usage_intervals(sql):
    for position, row in enumerate(
        compute_daily_intervals(
            sql(DAILY_COUNTS_SQL), ["weekday", "weekday_name"], "trips"
        ),
        1,
    ):
        yield row | {"sort_position": position}


@expected
def weekday_usage_intervals_no_holidays(sql):
    return compute_daily_intervals(
        exclude_holidays(sql(DAILY_COUNTS_SQL)), ["weekday", "weekday_name"], "trips"
    )


@expected
def weekday_rider_intervals(sql):
    return compute_daily_intervals(sql(DAILY_COUNTS_SQL), ["weekday"], "riders")


@expected
def station_weekday_intervals(sql):
    return compute_daily_intervals(
        exclude_holidays(sql(STATION_DAILY_COUNTS_SQL)),
        ["station_id", "weekday"],
        "trips",
    )


@expected
def weekday_interval_overlap(sql):
    for day_set, days in (
        ("all_days", sql(DAILY_COUNTS_SQL)),
        ("no_holidays", exclude_holidays(sql(DAILY_COUNTS_SQL))),
    ):
        counts = group_counts_by_weekday(days)
        for a, b in combinations(sorted(counts), 2):
            yield dict(
                day_set=day_set,
                weekday_a=a,
                weekday_b=b,
                mean_diff=mean(counts[b]) - mean(counts[a]),
                intervals_overlap=overlap(counts[a], counts[b]),
            )


@expected
def holiday_effect_by_weekday(sql):
    non_holiday_by_weekday = group_counts_by_weekday(
        exclude_holidays(sql(DAILY_COUNTS_SQL))
    )
    for weekday, counts in group_counts_by_weekday(sql(DAILY_COUNTS_SQL)).items():
        non_holiday = non_holiday_by_weekday.get(weekday, [])
        yield dict(
            weekday=weekday,
            holidays_removed=len(counts) - len(non_holiday),
            mean_all=mean(counts),
            mean_no_holidays=mean(non_holiday),
            mean_change=mean(non_holiday) - mean(counts) if non_holiday else None,
            intervals_overlap=overlap(counts, non_holiday),
        )


def compare_genders(trips):
    male, female = (
        [Fraction(trip["seconds"], 60) for trip in trips if trip["gender"] == gender]
        for gender in "MF"
    )
    t_test = select_fields(
        welch_t_test(male, female), "t_stat", "dof", "p_value", "ci_low", "ci_high"
    )
    stats = {name: value and float(value) for name, value in t_test.items()}
    return {
        "n_m": len(male),
        "n_f": len(female),
        "mean_m": mean(male),
        "mean_f": mean(female),
        **stats,
    }


@expected
def gender_duration_test(sql):
    yield compare_genders(
        sql("SELECT gender, seconds FROM parsed_trips WHERE seconds IS NOT NULL")
    )


@expected
def route_gender_duration_tests(sql):
    for route, trips in group_values(
        sql("SELECT origin_id, dest_id, gender, seconds FROM route_trips"), ROUTE_KEYS
    ).items():
        t_test = compare_genders(trips)
        if min(t_test["n_m"], t_test["n_f"]) >= 2:
            yield dict(zip(ROUTE_KEYS, route)) | t_test


@expected
def station_before_after_test(sql):
    for (station,), days in group_values(
        sql(STATION_DAILY_COUNTS_SQL), ["station_id"]
    ).items():
        before, after = (
            [day["trips"] for day in days if day["opened"] == is_after]
            for is_after in (False, True)
        )
        t_test = welch_t_test(after, before)
        yield dict(
            station_id=station,
            days_before=len(before),
            days_after=len(after),
            mean_before=mean(before),
            mean_after=mean(after),
            **select_fields(t_test, "t_stat", "dof", "p_greater"),
            p_two_sided=t_test["p_value"],
            **select_fields(t_test, "ci_low", "ci_high"),
        )


@expected
def area_opening_effect(sql):
    coords_by_station = {
        row["station_id"]: (row["lat"], row["lon"])
        for row in sql(get_job_sql("station_directory"))
    }
    trips = sql(
        "SELECT origin_id, dest_id, trip_date, trip_date >= DATE '2018-05-17' AS opened FROM repaired_trips"
    )

    def is_within_radius(a, b):
        if None in (*a, *b) or not all(
            abs(lat) <= 90 and abs(lon) <= 180 for lat, lon in (a, b)
        ):
            return False
        lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
        cosine = math.sin(lat1) * math.sin(lat2) + math.cos(lat1) * math.cos(
            lat2
        ) * math.cos(lon1 - lon2)
        return 6_371_000 * math.acos(min(cosine, 1)) <= 500

    for station, coords in coords_by_station.items():
        area = {station} | {
            other
            for other in coords_by_station
            if is_within_radius(coords, coords_by_station[other])
        }
        for scope, station_ids in (("station", {station}), ("area", area)):
            trips_by_day = group_values(
                [
                    trip
                    for trip in trips
                    if station_ids & {trip["origin_id"], trip["dest_id"]}
                ],
                ["opened", "trip_date"],
            )
            before, after = (
                [
                    len(rows)
                    for (opened, _), rows in trips_by_day.items()
                    if opened == is_after
                ]
                for is_after in (False, True)
            )
            t_test = welch_t_test(after, before, tail=0.05)
            yield dict(
                station_id=station,
                scope=scope,
                stations=len(station_ids),
                days_before=len(before),
                days_after=len(after),
                mean_before=mean(before),
                mean_after=mean(after),
                p_value=t_test["p_greater"],
                ci_low=t_test["ci_low"],
            )


@expected
def station_share_before_after(sql):
    daily_totals = sql(
        "SELECT trip_date, trip_date >= DATE '2018-05-17' AS opened, count(*) AS n FROM parsed_trips GROUP BY 1"
    )
    for (station,), days in group_values(
        sql(STATION_DAILY_COUNTS_SQL), ["station_id"], itemgetter("trip_date", "trips")
    ).items():
        counts_by_date = dict(days)
        before, after = (
            [
                counts_by_date.get(day["trip_date"], 0) / day["n"]
                for day in daily_totals
                if day["opened"] == is_after
            ]
            for is_after in (False, True)
        )
        t_test = select_fields(welch_t_test(after, before), "t_stat", "dof", "p_value")
        yield dict(
            station_id=station,
            share_before=mean(before),
            share_after=mean(after),
            **t_test,
        )


@expected
def route_slow_share_test(sql):
    for route in sql(SLOW_COUNTS_SQL):
        n, n_slow = route["n"], route["slow_trips"]
        p_value = sum(math.comb(n, k) * 4 ** (n - k) for k in range(n_slow + 1)) / 5**n
        ci_high = (
            1.0 if n_slow == n else textbook.beta_quantile(0.95, n_slow + 1, n - n_slow)
        )
        yield route | dict(
            slow_share=n_slow / n,
            p_value=max(p_value, 2.2e-16),
            ci_low=0.0,
            ci_high=ci_high,
        )


@expected
def route_slow_share_two_sided(sql):
    for route in sql(SLOW_COUNTS_SQL):
        n, n_slow = route["n"], route["slow_trips"]
        scaled_pmf = [math.comb(n, k) * 4 ** (n - k) for k in range(n + 1)]
        tail_masses = {
            "two-sided": [
                mass
                for mass in scaled_pmf
                if mass * 10**7 <= scaled_pmf[n_slow] * (10**7 + 1)
            ],
            "greater": scaled_pmf[n_slow:],
        }
        for (alternative, masses), tail_prob in zip(tail_masses.items(), (0.025, 0.05)):
            ci_low = (
                textbook.beta_quantile(tail_prob, n_slow, n - n_slow + 1)
                if n_slow
                else 0.0
            )
            ci_high = (
                textbook.beta_quantile(0.975, n_slow + 1, n - n_slow)
                if n_slow < n and alternative == "two-sided"
                else 1.0
            )
            yield dict(
                **select_fields(route, *ROUTE_KEYS),
                alternative=alternative,
                n=n,
                slow_trips=n_slow,
                slow_share=n_slow / n,
                p_value=max(sum(masses) / 5**n, 2.2e-16),
                ci_low=ci_low,
                ci_high=ci_high,
            )


@expected
def route_power_curve(sql):
    normal = NormalDist()
    for route in sql(SLOW_COUNTS_SQL):
        for permille in range(50, 201):
            effect_size = 2 * math.asin(math.sqrt(permille / 1000)) - 2 * math.asin(
                math.sqrt(0.2)
            )
            power = normal.cdf(
                normal.inv_cdf(0.05) - effect_size * math.sqrt(route["n"])
            )
            yield dict(
                **select_fields(route, *ROUTE_KEYS),
                share_permille=permille,
                n=route["n"],
                effect_size=effect_size,
                test_power=power,
            )


@expected
def age_band_anova(sql):
    trips = sql(BANDED_TRIPS_SQL)
    bands = list(group_values(trips, ["band_no"], GET_MINUTES).values())
    yield dict(bands=len(bands), n=len(trips), **anova(bands))


@expected
def station_age_anova(sql):
    for (origin,), trips in group_values(
        sql(f"{BANDED_TRIPS_SQL} AND origin_id IS NOT NULL"), ["origin_id"]
    ).items():
        bands = list(group_values(trips, ["band_no"], GET_MINUTES).values())
        yield dict(
            origin_id=origin,
            n=len(trips),
            bands=len(bands),
            **select_fields(anova(bands), "f_stat", "p_value"),
        )


@expected
def age_band_tukey(sql):
    for younger, older, comparison in tukey(
        group_values(sql(BANDED_TRIPS_SQL), ["band_no", "age_band"], GET_MINUTES)
    ):
        yield dict(older_band=older[1], younger_band=younger[1], **comparison)


@expected
def station_weekday_duration_tukey(sql):
    valid_trips = sql(
        "SELECT origin_id, weekday, minutes FROM repaired_trips WHERE origin_id + minutes IS NOT NULL"
    )
    for (origin,), trips in group_values(valid_trips, ["origin_id"]).items():
        for (a,), (b,), comparison in tukey(
            group_values(trips, ["weekday"], GET_MINUTES)
        ):
            yield dict(origin_id=origin, weekday_a=a, weekday_b=b, **comparison)


@expected
def iterated_outlier_fences(sql):
    trips = sql("SELECT origin_id, dest_id, seconds FROM route_trips")
    for route, seconds in group_values(
        trips, ROUTE_KEYS, itemgetter("seconds")
    ).items():
        inliers, iterations = seconds, 0
        while max(inliers) > (
            fence := (5 * quantile(inliers, 0.75) - 3 * quantile(inliers, 0.25)) / 2
        ):
            inliers, iterations = [
                value for value in inliers if value <= fence
            ], iterations + 1
        yield dict(zip(ROUTE_KEYS, route)) | dict(
            n=len(seconds),
            kept=len(inliers),
            rounds=iterations,
            final_fence=float(fence / 60),
            mean_minutes=mean(inliers) / 60,
        )


def build_design_and_response(rows, n_terms):
    values = np.array([[1, *row.values()] for row in rows], dtype=float).reshape(
        -1, n_terms + 1
    )
    return values[:, :-1], values[:, -1]


def has_full_column_rank(design_matrix):
    return (
        len(design_matrix) > 0
        and np.linalg.matrix_rank(design_matrix) == design_matrix.shape[1]
    )


@expected
def duration_linear_model(sql):
    x, y = build_design_and_response(
        sql("""
        SELECT age, gender = 'F', weekday IN (1, 7), origin_name = dest_name, minutes
        FROM aged_trips WHERE gender IN ('M', 'F') AND minutes IS NOT NULL"""),
        5,
    )
    coefficients = [None] * 5
    std_errors = [None] * 5
    r_squared = None
    if len(y) > 5 and has_full_column_rank(x) and np.ptp(y) > 0:
        beta, (rss,), *_ = np.linalg.lstsq(x, y)
        coefficients = beta.tolist()
        r_squared = float(1 - rss / (y.var() * len(y)))
        std_errors = np.sqrt(
            np.diag(np.linalg.inv(x.T @ x)) * rss / (len(y) - 5)
        ).tolist()
    for term, coefficient, std_error in zip(
        ("intercept", "age", "female", "weekend", "round_trip"),
        coefficients,
        std_errors,
    ):
        yield dict(
            term=term,
            coefficient=coefficient,
            std_error=std_error,
            n=len(y),
            r_squared=r_squared,
        )


@expected
def station_usage_model(sql):
    stat_names = (
        "intercept",
        "weekend_effect",
        "holiday_effect",
        "opening_effect",
        "rmse",
    )
    for (station,), days in group_values(
        sql(STATION_DAILY_COUNTS_SQL), ["station_id"]
    ).items():
        x, y = build_design_and_response(
            [
                {"weekend": d["weekday"] in (1, 7)}
                | select_fields(d, "holiday", "opened", "trips")
                for d in days
            ],
            4,
        )
        stats = [None] * 5
        if has_full_column_rank(x):
            beta = np.linalg.lstsq(x, y)[0]
            stats = [
                float(v) if abs(v) >= 1e-6 else 0.0
                for v in (*beta, np.sqrt(np.mean((y - x @ beta) ** 2)))
            ]
        yield dict(station_id=station, n_days=len(days), **dict(zip(stat_names, stats)))


@expected
def slow_trip_model(sql):
    x, y = build_design_and_response(
        sql(
            "SELECT metres / 1000, weekday IN (1, 7), minutes > 15 FROM measured_trips WHERE kmh > 0"
        ),
        3,
    )
    coefficients, log_loss = [None] * 3, None
    if has_full_column_rank(x) and np.ptp(y) > 0:
        beta = np.zeros(3)
        for _ in range(25):
            probs = 1 / (1 + np.exp(-x @ beta))
            beta += np.linalg.solve(
                x.T @ (x * (probs * (1 - probs))[:, None]), x.T @ (y - probs)
            )
        coefficients = beta.tolist()
        log_loss = float(-np.log(np.where(y, probs, 1 - probs)).mean())
    for term, coefficient in zip(("intercept", "km", "weekend"), coefficients):
        yield dict(term=term, coefficient=coefficient, n=len(y), log_loss=log_loss)


@expected
def station_name_reconciliation(sql):
    key_expr = "nfc_normalize(lower(trim(name, ' '))) AS spelling"
    endpoints_sql = "SELECT origin_name AS name, origin_id AS id FROM trips UNION ALL SELECT dest_name, dest_id FROM trips"
    fixes = sql(
        f"SELECT {key_expr}, station_id FROM (SELECT *, station_name AS name FROM station_fixes)"
    )
    fixes = group_values(fixes, ["spelling"], itemgetter("station_id"))
    for key, endpoints in group_values(
        sql(f"SELECT *, {key_expr} FROM ({endpoints_sql})"), ["spelling"]
    ).items():
        candidate_ids = set(
            fixes.get(key) or (endpoint["id"] for endpoint in endpoints)
        ) - {None}
        resolution = {0: "unknown", 1: "fix" if key in fixes else "log"}.get(
            len(candidate_ids), "ambiguous"
        )
        resolved_id = min(candidate_ids) if len(candidate_ids) == 1 else None
        ids_by_name = group_values(endpoints, ["name"], itemgetter("id"))
        for (name,), ids in ids_by_name.items():
            changed_ids = [
                raw_id
                for raw_id in ids
                if resolved_id is not None and raw_id != resolved_id
            ]
            yield dict(
                station_name=name,
                usual_name=max(
                    sorted(ids_by_name), key=lambda name: len(ids_by_name[name])
                )[0],
                resolution=resolution,
                station_id=resolved_id,
                sightings=len(ids),
                filled_ends=changed_ids.count(None),
                corrected_ends=len(changed_ids) - changed_ids.count(None),
            )


@expected
def report_refresh_run(sql):
    def run_hypothesis_tests(trips):
        """Yield ((test name, subject), (trip count, p-value)) for each hypothesis test."""
        trips_with_duration = [trip for trip in trips if trip["minutes"] is not None]
        for route, minutes in group_values(
            trips_with_duration, ROUTE_KEYS, GET_MINUTES
        ).items():
            n, n_slow = len(minutes), sum(value > 15 for value in minutes)
            if None not in route:
                p_value = (
                    sum(math.comb(n, k) * 4 ** (n - k) for k in range(n_slow + 1))
                    / 5**n
                )
                yield ("route", "%d>%d" % route), (n, max(p_value, 2.2e-16))
        visits = [
            trip | {"id": endpoint_id}
            for trip in trips
            for endpoint_id in {trip["origin_id"], trip["dest_id"]} - {None}
        ]
        for (station,), dates in group_values(
            visits, ["id"], itemgetter("trip_date")
        ).items():
            samples = (
                [
                    n
                    for day, n in Counter(dates).items()
                    if (str(day) >= "2018-05-17") == is_after
                ]
                for is_after in (1, 0)
            )
            yield ("station", str(station)), (
                len(dates),
                welch_t_test(*samples)["p_greater"],
            )
        samples = [
            [
                trip["minutes"]
                for trip in trips_with_duration
                if trip["gender"] == gender
            ]
            for gender in "MF"
        ]
        yield ("gender", "all"), (
            sum(map(len, samples)),
            welch_t_test(*samples)["p_value"],
        )

    existing_trips = sql(
        "SELECT origin_id, dest_id, gender, trip_date, minutes FROM repaired_trips"
    )
    baseline = dict(run_hypothesis_tests(existing_trips))
    for key, (n, p_after) in run_hypothesis_tests(
        existing_trips + sql(INSERTED_ROWS_SQL)
    ):
        n_before, p_before = baseline.get(key, (0, None))
        yield dict(
            test_name=key[0],
            subject=key[1],
            added_trips=n - n_before,
            p_before=p_before,
            p_after=p_after,
            verdict_changed=((p_before or 1) < 0.05) != ((p_after or 1) < 0.05),
        )


@pytest.mark.parametrize("job", EXPECTED)
def test_job_matches_reference_implementation(job, result, sql):
    # The expected Tukey values come from quadrature that is only accurate to about six digits in the far tail.
    assert_same_rows(
        result, list(EXPECTED[job](sql)), tolerance=1e-6 if "tukey" in job else 1e-8
    )
