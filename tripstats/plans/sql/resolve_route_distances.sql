SELECT
    origin_id, origin_lat, origin_lon, dest_id, dest_lat, dest_lon, count(*) AS trip_count,
    2 * 6371000 * asin(sqrt(
        sin(radians(dest_lat - origin_lat) / 2) ** 2
        + cos(radians(origin_lat)) * cos(radians(dest_lat)) * sin(radians(dest_lon - origin_lon) / 2) ** 2
    )) AS metres
FROM repaired_trips
WHERE origin_name <> dest_name AND NOT isnan(origin_id + origin_lat + origin_lon + dest_id + dest_lat + dest_lon)
GROUP BY origin_id, origin_lat, origin_lon, dest_id, dest_lat, dest_lon
