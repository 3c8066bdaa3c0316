"""Helpers for building test rows and writing them to input directories."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tripstats.sources.tables import SCHEMAS


def add_parquet_file(data_dir, table, rows, name="part-0"):
    """Write dict rows as a single Parquet file in an input table's directory."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table])),
        table_dir / f"{name}.parquet",
    )


def write_tables(data_dir, **tables):
    """Write all input tables to ``data_dir``, leaving unspecified tables empty."""
    for table in SCHEMAS:
        add_parquet_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def make_station(number, **overrides):
    """Build the attributes of a synthetic station."""
    lat = round(10 + number * 0.007, 6)
    lon = round(20 + number * 3 % 10 * 0.01, 6)
    return {
        "id": number,
        "name": f"Station {number}",
        "lon": lon,
        "lat": lat,
        "address": f"Street {number}",
    } | overrides


def make_station_fix(station):
    """Build a ``station_fixes`` row from the given station attributes."""
    return {
        "station_name": station["name"],
        "station_id": station["id"],
        **{k: station[k] for k in ("lat", "lon", "address")},
    }


def make_trip(
    trip_id,
    start=datetime(2018, 3, 5, 8),
    seconds=600,
    origin=None,
    dest=None,
    **overrides,
):
    """Build a complete, consistent trip record, by default from station 1 to station 2."""
    return {
        "trip_id": trip_id,
        "user_id": 1,
        "gender": "F",
        "start_ts": start,
        **{
            f"origin_{name}": value
            for name, value in (origin or make_station(1)).items()
        },
        "duration_text": f"0 days {seconds // 3600:02d}:{seconds // 60 % 60:02d}:{seconds % 60:02d}.000000000",
        "end_ts": start + timedelta(seconds=seconds),
        **{f"dest_{name}": value for name, value in (dest or make_station(2)).items()},
    } | overrides


def csv_line(row):
    """Serialize a trip as a line of a source CSV file."""

    def format_field(value):
        text = "NA" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"' if "," in text or '"' in text else text
        )

    return ",".join(
        format_field(value) for name, value in row.items() if name != "trip_id"
    )


def make_file_lines(file_name, lines):
    """Build the rows of a raw lines table for one file."""
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, 1)
    ]


def make_registration(
    reg_id, user_id, age, file_year=2018, sex="F", signup_text="2018-01-02"
):
    """Build a ``registrations`` row."""
    return dict(
        reg_id=reg_id,
        file_year=file_year,
        user_id=user_id,
        sex=sex,
        age=age,
        signup_text=signup_text,
    )


def make_response_body(metres):
    """Build a routing API response body with the given distance."""
    return (
        '{"rows": [{"elements": [{"distance": {"text": "far", "value": %s}}]}], "status": "OK"}'
        % metres
    )


def make_route_response(response_id, origin, dest, body, day=1):
    """Build a ``route_responses`` row."""
    return dict(
        response_id=response_id,
        fetched_at=datetime(2019, 1, day),
        body=body,
        origin_lat=origin["lat"],
        origin_lon=origin["lon"],
        dest_lat=dest["lat"],
        dest_lon=dest["lon"],
    )
