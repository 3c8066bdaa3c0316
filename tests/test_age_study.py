"""Test the age study against reference statistics and hand-computed results. Malformed lines are synthetic."""

import math

import pytest

from tests.support.compare import assert_same_rows
from tests.support.faults import stop_while_writing
from tests.support.tables import (
    make_file_lines,
    make_registration,
    make_trip,
    write_tables,
)
from tests.support.textbook import anova, group_values, mean, tukey
from tripstats.plans.age_study import age_study_run
from tripstats.storage.table import StoredTable


@pytest.mark.parametrize("job", ["age_study_run"])
def test_counts_all_trips_and_matches_reference_statistics(job, result, sql):
    groups = {
        name: rows
        for (name,), rows in group_values(
            sql("SELECT * FROM age_grouped_trips"), ["age_group"]
        ).items()
    }
    minutes = {
        name: [row["minutes"] for row in rows if row["minutes"] is not None]
        for name, rows in groups.items()
    }
    bands = {
        name: values
        for name, values in minutes.items()
        if name.startswith("(") and values
    }
    anova_table = anova(list(bands.values()))
    significant_pairs = [
        pair for *pair, comparison in tukey(bands) if (comparison["p_adj"] or 1) < 0.05
    ]
    expected = [
        {
            "age_group": name,
            "trip_count": len(rows),
            "riders": len({row["user_id"] for row in rows}),
            "recovered_riders": len(
                {row["user_id"] for row in rows if row["recovered"]}
            ),
            "conflicting_riders": len(
                {row["user_id"] for row in rows if (row["distinct_ages"] or 0) > 1}
            ),
            "mean_minutes": mean(minutes[name]),
            "differing_bands": sum(name in pair for pair in significant_pairs),
            "f_stat": anova_table["f_stat"],
            "p_value": anova_table["p_value"],
        }
        for name, rows in groups.items()
    ]
    assert_same_rows(result, expected, tolerance=1e-7)


def test_merge_follows_precedence_and_rerun_after_failure_is_idempotent(
    spark, tmp_path
):
    # Rider 1 is the youngest. CSV records override same-year registrations (2), but not later ones (3). Rider 4 is
    # CSV-only, so the last record by file name and line number wins. Rider 5's latest age is null; 7 is unregistered.
    registrations = [
        make_registration(*row)
        for row in [(1, 1, 20), (99, 2, 55, 2017), (2, 3, 40), (3, 5, 33, 2016)]
    ]
    lines = [
        *make_file_lines(
            "s_2017_a.csv", ["age,user_id", "61,4", "140,4", "NA,5", "30,NA", "cut off"]
        ),
        *make_file_lines(
            "s_2017_B.csv", ["user_id,age", "2,30", "3,77", "8,50", "4,62"]
        ),
        *make_file_lines("undated.csv", ["user_id,age", "7,25"]),
    ]
    minutes_by_rider = {
        1: [5],
        2: [10, 10, 10, 12, 8],
        3: [20, 20, 20, 22, 18],
        4: [7],
        5: [9],
        7: [3],
    }
    rides = [
        (rider, minutes)
        for rider, durations in minutes_by_rider.items()
        for minutes in durations
    ]
    trips = [
        make_trip(trip_id, seconds=60 * minutes, user_id=rider)
        for trip_id, (rider, minutes) in enumerate(rides)
    ]
    trips.append(make_trip(99, user_id=7, duration_text=None))
    data_dir = write_tables(
        tmp_path / "in",
        trips=trips,
        registrations=registrations,
        signup_csv_lines=lines[::-1] + lines,
    )
    store_dir = str(tmp_path / "store")

    with stop_while_writing(f"{store_dir}/age_band_tukey"):
        age_study_run(spark, data_dir, store_dir, bands=2)
    rows = age_study_run(spark, data_dir, store_dir, bands=2).collect()

    assert sorted(row[:7] for row in rows) == [
        ("(20,30]", 5, 1, 0, 1, 10.0, 1),
        ("(30,40]", 5, 1, 0, 1, 20.0, 1),
        ("no_age", 2, 2, 1, 2, 8.0, 0),
        ("no_band", 1, 1, 0, 0, 5.0, 0),
        ("unregistered", 2, 1, 0, 0, 3.0, 0),
    ]
    # The sum of squares is 250 between bands, and 16 within bands on 8 degrees of freedom.
    assert all(math.isclose(row.f_stat, 125) for row in rows)

    def read_rows(name, *columns):
        return sorted(
            StoredTable(spark, f"{store_dir}/{name}").read().select(*columns).collect()
        )

    assert read_rows("merged_riders", "user_id", "age") == [
        (1, 20),
        (2, 30),
        (3, 40),
        (4, 140),
        (5, None),
        (8, 50),
    ]
    assert read_rows("conflicting_riders", "user_id", "distinct_ages") == [
        (2, 2),
        (3, 2),
        (4, 3),
        (5, 2),
    ]
    assert read_rows("unregistered_riders", "user_id", "trip_count") == [(7, 2)]
    assert read_rows("age_band_anova", "bands", "n") == [(2, 10)]
    assert read_rows("age_band_tukey", "older_band", "younger_band", "mean_diff") == [
        ("(30,40]", "(20,30]", 10.0)
    ]
    assert read_rows(
        "merged_riders_quarantine", "file_name", "line_no", "line_text", "reason"
    ) == [
        ("s_2017_a.csv", 5, "30,NA", "no rider id"),
        ("s_2017_a.csv", 6, "cut off", "broken line"),
        ("undated.csv", 2, "7,25", "no year in the file name"),
    ]
