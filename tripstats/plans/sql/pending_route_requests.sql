-- Adding zero drops the sign of a negative zero.
SELECT
    printf(
        'origins=%.6f,%.6f&destinations=%.6f,%.6f', origin_lat + 0.0, origin_lon + 0.0, dest_lat + 0.0, dest_lon + 0.0
    ) AS request_text,
    count(*) AS trip_count
FROM measured_trips
WHERE metres IS NULL AND NOT isnan(origin_lat + origin_lon + dest_lat + dest_lon)
GROUP BY ALL
