"""Great-circle distance, computed without a routing service."""

import numpy as np
import pandas as pd

EARTH_RADIUS_METRES = 6_371_000


def great_circle_metres(pairs: pd.DataFrame) -> pd.Series:
    """Return the haversine distance in metres between each row's origin and destination coordinates."""
    lat1, lon1, lat2, lon2 = (
        np.radians(pairs[name])
        for name in ("origin_lat", "origin_lon", "dest_lat", "dest_lon")
    )
    haversine = (
        np.sin((lat2 - lat1) / 2) ** 2
        + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_METRES * np.arcsin(np.sqrt(np.clip(haversine, 0, 1)))
