WITH ends AS (
    SELECT 'origin' AS trip_end, origin_name AS station_name FROM trips WHERE origin_id IS NULL
    UNION ALL
    SELECT 'dest', dest_name FROM trips WHERE dest_id IS NULL
)
SELECT
    trip_end, station_name, count(*) AS trip_count,
    station_name IN (SELECT station_name FROM station_fixes) AS has_fix
FROM ends
GROUP BY trip_end, station_name
