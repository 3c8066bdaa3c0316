WITH named AS (
    SELECT unnest(range(8)) AS place, unnest([
        'user_id', 'origin_id', 'origin_lon', 'origin_lat', 'dest_id', 'dest_lon', 'dest_lat', 'minutes'
    ]) AS column_name
),
stacked AS (
    SELECT trip_id, unnest(range(8)) AS place, nullif(unnest([
        user_id, origin_id, origin_lon, origin_lat, dest_id, dest_lon, dest_lat, minutes
    ]::DOUBLE[]), 'NaN') AS v
    FROM repaired_trips
)
SELECT
    column_name, count(v) AS n, count(trip_id) - count(v) AS missing,
    min(v) AS min_value, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
    favg(v) AS mean, quantile_cont(v, 0.75) AS q3, max(v) AS max_value
FROM named
LEFT JOIN stacked USING (place)
GROUP BY ALL
