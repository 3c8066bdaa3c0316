"""Test that the CLI runs jobs with the given parameters and reports invalid arguments."""

import csv
import re
from datetime import datetime

import pytest

from tests.support.tables import make_trip, write_tables
from tripstats.__main__ import main
from tripstats.catalog import JOBS


@pytest.mark.usefixtures("spark")
def test_applies_job_parameters_and_writes_output(tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        trips=[make_trip(1, datetime(2018, 3, 5)), make_trip(2, datetime(2018, 3, 6))],
    )
    main(
        [
            "station_daily_usage",
            data_dir,
            "--set",
            "opening=2018-03-06",
            "--output",
            f"{tmp_path}/out",
            "--format",
            "csv",
        ]
    )
    rows = [
        row
        for part in (tmp_path / "out").glob("*.csv")
        for row in csv.DictReader(part.read_text().splitlines())
    ]
    assert {(row["trip_date"], row["after_opening"]) for row in rows} == {
        ("2018-03-05", "0"),
        ("2018-03-06", "1"),
    }


@pytest.mark.usefixtures("spark")
def test_filters_sorts_and_prints_result(tmp_path, capsys):
    data_dir = write_tables(
        tmp_path,
        trips=[make_trip(month, datetime(2018, month, 1)) for month in (9, 2, 4)],
    )
    main(
        [
            "monthly_trip_counts",
            data_dir,
            "--where",
            "month_no > 2",
            "--order-by",
            "month_no",
        ]
    )
    assert re.findall("February|April|September", capsys.readouterr().out) == [
        "April",
        "September",
    ]


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        (["--store", "x"], "no parameter store_dir"),
        (["--set", "bins=many"], "can't read 'many'"),
    ],
)
def test_invalid_parameters_exit_with_error_message(capsys, options, complaint):
    with pytest.raises(SystemExit):
        main(["duration_histogram", "anywhere", *options])
    assert complaint in capsys.readouterr().err


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
