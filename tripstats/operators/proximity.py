"""Grid-based spatial self-join that finds nearby locations without a cross join."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    cos,
    explode,
    floor,
    radians,
    sequence,
    sin,
)

from tripstats.numerics.geography import EARTH_RADIUS_METRES

_AXES = ("x", "y", "z")


def find_neighbours_within(
    locations_df: DataFrame, key: str, radius_metres: float
) -> DataFrame:
    """Pair each ``key`` with every other location (``neighbour``) within a great-circle radius of its ``lat``, ``lon``.

    Locations are mapped to the unit sphere and bucketed into a 3D grid with cells as wide as the radius. Only adjacent
    cells are compared, and the poles and antimeridian need no special handling. Invalid coordinates are excluded.
    """
    if radius_metres < 0:
        raise ValueError("a distance can't be negative")
    chord = 2 * math.sin(min(radius_metres / EARTH_RADIUS_METRES, math.pi) / 2)
    lat, lon = radians("lat"), radians("lon")
    valid_df = locations_df.filter(
        col("lat").between(-90, 90) & col("lon").between(-180, 180)
    )
    points = valid_df.select(
        key, array(cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)).alias("point")
    )
    points = points.withColumns(
        {axis: floor(col("point")[i] / (chord + 1e-9)) for i, axis in enumerate(_AXES)}
    )
    candidates = points.withColumnsRenamed({key: "neighbour", "point": "other"})
    for axis in _AXES:
        candidates = candidates.withColumn(
            axis, explode(sequence(col(axis) - 1, col(axis) + 1))
        )
    dist_sq = sum((col("point")[i] - col("other")[i]) ** 2 for i in range(3))
    pairs_df = points.join(candidates, list(_AXES)).filter(
        (dist_sq <= chord**2) & (col(key) != col("neighbour"))
    )
    return pairs_df.select(key, "neighbour")
