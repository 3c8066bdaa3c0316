WITH completed AS (
    SELECT
        user_id, minutes,
        coalesce(isfinite(origin_lat + origin_lon + dest_lat + dest_lon), false) AS has_pair,
        has_pair AND metres IS NOT NULL AS on_road,
        CASE WHEN on_road THEN metres WHEN has_pair THEN 2 * 6371000 * asin(sqrt(
            sin(radians(dest_lat - origin_lat) / 2) ** 2
            + cos(radians(origin_lat)) * cos(radians(dest_lat)) * sin(radians(dest_lon - origin_lon) / 2) ** 2
        )) END / 1000 AS km,
        km > 0 AND minutes > 0 AS usable
    FROM measured_trips
)
SELECT
    user_id,
    count(*) AS trip_count,
    count(*) FILTER (on_road) AS road_trips,
    count(*) FILTER (has_pair AND NOT on_road) AS resolved_trips,
    count(*) FILTER (NOT has_pair) AS unknown_trips,
    count(*) FILTER (usable) AS usable_trips,
    1 / avg(minutes / 60 / km) FILTER (usable) AS harmonic_kmh,
    sum(km) FILTER (usable) / sum(minutes / 60) FILTER (usable) AS weighted_kmh
FROM completed
GROUP BY user_id
