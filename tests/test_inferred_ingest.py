"""Test ingestion of CSV files with many different schemas. File contents are synthetic."""

from datetime import date, datetime

import pytest

from tests.support.tables import make_file_lines, write_tables
from tripstats.plans import inferred_ingest
from tripstats.storage.table import StoredTable, rebuild_table

NUM_LAYOUTS = 100
# The column shared by all layouts cycles through these (raw text, inferred type, stored value) cases.
SHARED_COLUMN_CASES = [
    ("12", "bigint", 12),
    ("2018-11-04", "date", date(2018, 11, 4)),
    ("text", "string", "text"),
]


def test_profiles_many_layouts_with_bounded_file_scan_count(
    spark, tmp_path, monkeypatch
):
    lines, expected = [], set()
    for i in range(NUM_LAYOUTS):
        text, type_name, _ = SHARED_COLUMN_CASES[i % 3]
        lines += make_file_lines(
            f"{i}.csv", [f"shared,own{i}", f"{text},{i}", "NA,-1.5", "NA,junk"]
        )
        ranges = {
            "bigint": (12, 12, None, None),
            "date": (None, None, *[datetime(2018, 11, 4)] * 2),
        }
        expected |= {
            (f"own{i},shared", f"own{i}", "double", 3, 2, 1, -1.5, i, None, None),
            (
                f"own{i},shared",
                "shared",
                type_name,
                3,
                1,
                0,
                *ranges.get(type_name, [None] * 4),
            ),
        }
    scan_counts = {}

    def rebuild_table_spy(path, df):
        scan_counts[path.rpartition("/")[2]] = (
            df._jdf.queryExecution().sparkPlan().toString().count("FileScan")
        )
        return rebuild_table(path, df)

    monkeypatch.setattr(inferred_ingest, "rebuild_table", rebuild_table_spy)
    data_dir = write_tables(tmp_path / "in", trip_csv_lines=lines)
    store_dir = f"{tmp_path}/a store"
    assert (
        set(
            inferred_ingest.csv_inferred_ingest(
                spark, data_dir, store_dir, required_share=0.6
            ).collect()
        )
        == expected
    )
    assert (scan_counts["csv_misfits"], scan_counts["csv_layouts"]) == (
        2,
        1 + len(SHARED_COLUMN_CASES),
    )

    def read_table(name):
        return StoredTable(spark, f"{store_dir}/{name}").read()

    expected_cast_failures = {
        (f"trip_csv_lines/{i}.csv", 4, f"own{i}", "junk") for i in range(NUM_LAYOUTS)
    }
    assert (
        set(read_table("csv_misfits").drop("table_name").collect())
        == expected_cast_failures
    )
    for i, (_, _, value) in enumerate(SHARED_COLUMN_CASES):
        table_name = (
            read_table("csv_layouts")
            .filter(f"column_name = 'own{i}'")
            .first()
            .table_name
        )
        assert set(read_table(table_name).collect()) == {
            (i, value),
            (-1.5, None),
            (None, None),
        }


def test_special_column_names_round_trip(spark, tmp_path):
    names = [
        "A",
        "a",
        "a_",
        "a.b",
        "`x`",
        "_metadata",
        "table_name",
        "value_0",
        "row count",
    ]
    lines = make_file_lines(
        "1.csv", [",".join(names), ",".join(map(str, range(len(names))))]
    )
    lines += make_file_lines("2.csv", ["a", "7"])
    profile_df = inferred_ingest.csv_inferred_ingest(
        spark, write_tables(tmp_path, trip_csv_lines=lines)
    )
    expected = [*((name, 1, index) for index, name in enumerate(names)), ("a", 1, 7)]
    assert sorted(
        profile_df.select("column_name", "filled", "max_number").collect()
    ) == sorted(expected)


def test_rejects_invalid_required_share_before_reading_input(spark):
    with pytest.raises(ValueError, match="share of values"):
        inferred_ingest.csv_inferred_ingest(spark, "nowhere", required_share=1.5)
