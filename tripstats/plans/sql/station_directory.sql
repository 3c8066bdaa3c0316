WITH seen(station_id, station_name, lat, lon, address, start_ts, trip_id, is_dest) AS (
    SELECT origin_id, origin_name, origin_lat, origin_lon, origin_address, start_ts, trip_id, false FROM repaired_trips
    UNION ALL
    SELECT dest_id, dest_name, dest_lat, dest_lon, dest_address, start_ts, trip_id, true FROM repaired_trips
)
SELECT
    station_id, station_name, lat, lon, address,
    count(*) OVER station AS sightings,
    count(DISTINCT station_name) OVER station AS distinct_names,
    count(DISTINCT (lat, lon)) FILTER (NOT isnan(lat + lon)) OVER station AS distinct_positions
FROM seen
WHERE station_id IS NOT NULL
WINDOW station AS (PARTITION BY station_id)
QUALIFY row_number() OVER (station ORDER BY start_ts DESC, trip_id DESC, is_dest DESC) = 1
