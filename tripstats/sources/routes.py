"""Parsing of stored routing service responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, when

from tripstats.functions.routing import parse_distance_metres
from tripstats.operators.columns import with_column_evaluated_once
from tripstats.operators.keys import last_per_key
from tripstats.operators.trips import COORDINATES

# Sort key that orders responses from oldest to newest.
RESPONSE_ORDER = ("fetched_at", "response_id")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add the parsed distance in ``metres`` and a ``problem`` column, which is null for valid responses."""
    missing_coordinate = greatest(*(col(name).isNull() for name in COORDINATES))
    problem = when(missing_coordinate, "missing coordinate").when(
        col("metres").isNull(), "no distance in the body"
    )
    return with_column_evaluated_once(
        responses, "metres", parse_distance_metres("body")
    ).withColumn("problem", problem)


def filter_valid_responses(responses: DataFrame) -> DataFrame:
    """Return the coordinates, ``metres``, ``response_id`` and ``fetched_at`` of valid parsed responses."""
    return responses.filter(col("problem").isNull()).select(
        *COORDINATES, "metres", "response_id", "fetched_at"
    )


def get_latest_distances(responses: DataFrame) -> DataFrame:
    """Return the latest valid response per directed route. A later failure never overwrites a distance."""
    return last_per_key(
        filter_valid_responses(parse_responses(responses)), COORDINATES, RESPONSE_ORDER
    )
