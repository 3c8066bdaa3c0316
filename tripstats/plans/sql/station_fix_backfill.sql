WITH ends(name, id, lat, lon, address) AS (
    SELECT origin_name, origin_id, origin_lat, origin_lon, origin_address FROM trips
    UNION ALL
    SELECT dest_name, dest_id, dest_lat, dest_lon, dest_address FROM trips
),
compared AS (
    SELECT
        f.station_name, e.name, e.id,
        (e.id = f.station_id AND e.lat = f.lat AND e.lon = f.lon AND e.address = f.address) IS TRUE AS same
    FROM station_fixes f
    LEFT JOIN ends e ON e.name = f.station_name
)
SELECT
    station_name,
    count(name) AS matched_ends,
    count(name) FILTER (id IS NULL) AS filled_ends,
    count(id) FILTER (NOT same) AS corrected_ends,
    count(id) FILTER (same) AS unchanged_ends
FROM compared
GROUP BY ALL
