-- For each stage, trip and logged column, in table order: whether the value is missing.
WITH staged AS (SELECT 'before' AS stage, * FROM parsed_trips UNION ALL SELECT 'after', * FROM repaired_trips)
SELECT
    stage, trip_id, unnest(range(15)) AS place,
    unnest([
        'user_id', 'gender', 'start_ts', 'origin_id', 'origin_name', 'origin_lon', 'origin_lat', 'origin_address',
        'duration_text', 'end_ts', 'dest_id', 'dest_name', 'dest_lon', 'dest_lat', 'dest_address'
    ]) AS column_name,
    unnest([
        user_id IS NULL, gender IS NULL, start_ts IS NULL, origin_id IS NULL, origin_name IS NULL,
        isnan(origin_lon) IS NOT FALSE, isnan(origin_lat) IS NOT FALSE, origin_address IS NULL,
        duration_clock IS NULL, end_ts IS NULL, dest_id IS NULL, dest_name IS NULL,
        isnan(dest_lon) IS NOT FALSE, isnan(dest_lat) IS NOT FALSE, dest_address IS NULL
    ]) AS is_missing
FROM staged
