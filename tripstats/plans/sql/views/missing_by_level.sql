-- For each logged column, factor and level: the trips that lack the column's value, and those that have it.
WITH factors AS (
    SELECT
        trip_id,
        unnest(['gender', 'origin_name', 'dest_name', 'weekday', 'trip_month']) AS factor,
        unnest([gender, origin_name, dest_name, weekday::VARCHAR, strftime(start_ts, '%Y-%m')]) AS level
    FROM parsed_trips
)
SELECT column_name, factor, level, count(*) FILTER (is_missing) AS missing, count(*) FILTER (NOT is_missing) AS present
FROM missing_flags
JOIN factors USING (trip_id)
WHERE stage = 'before' AND column_name <> factor
GROUP BY ALL
