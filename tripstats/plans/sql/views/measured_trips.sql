-- The one-way trips with their road distance and speed.
SELECT t.*, d.metres, (d.metres / 1000) / (nullif(t.minutes, 0) / 60) AS kmh
FROM repaired_trips t
LEFT JOIN road_distances d USING (origin_lat, origin_lon, dest_lat, dest_lon)
WHERE t.origin_name <> t.dest_name
