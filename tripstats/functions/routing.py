"""Expressions for building routing service requests, parsing responses and computing speeds."""

from pyspark.sql import Column
from pyspark.sql.functions import format_string, get, try_divide

from tripstats.functions import ColumnOrName, as_column
from tripstats.functions.text import parse_json_struct, parse_json_parts

# Query string format and response schemas for distance requests. Rows and elements are parsed individually, so a
# malformed later entry doesn't invalidate the first.
REQUEST_FORMAT = "origins=%.6f,%.6f&destinations=%.6f,%.6f"
RESPONSE_SCHEMA = "struct<rows: array<string>>"
ROW_SCHEMA = "struct<elements: array<string>>"
ELEMENT_SCHEMA = "struct<distance: struct<value: bigint>>"


def build_route_query(
    origin_lat: ColumnOrName,
    origin_lon: ColumnOrName,
    dest_lat: ColumnOrName,
    dest_lon: ColumnOrName,
) -> Column:
    """Build the query string for one directed route, without the host or credentials."""
    return format_string(REQUEST_FORMAT, origin_lat, origin_lon, dest_lat, dest_lon)


def parse_distance_metres(body: ColumnOrName) -> Column:
    """Return the integer at ``rows[0].elements[0].distance.value`` of a well-formed response, otherwise null."""
    first_row = parse_json_struct(
        get(parse_json_parts(body, RESPONSE_SCHEMA)["rows"], 0), ROW_SCHEMA
    )
    return parse_json_struct(get(first_row["elements"], 0), ELEMENT_SCHEMA)["distance"][
        "value"
    ]


def speed_kmh(metres: ColumnOrName, minutes: ColumnOrName) -> Column:
    """Return the speed in kilometres per hour, or null if the duration is zero."""
    return try_divide(as_column(metres) / 1000, as_column(minutes) / 60)
