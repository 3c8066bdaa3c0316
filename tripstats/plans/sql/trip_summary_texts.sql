WITH named AS (
    SELECT unnest(range(6)) AS place, unnest([
        'gender', 'origin_name', 'origin_address', 'duration_text', 'dest_name', 'dest_address'
    ]) AS column_name
),
stacked AS (
    SELECT trip_id, unnest(range(6)) AS place, unnest([
        gender, origin_name, origin_address, duration_text, dest_name, dest_address
    ]) AS v
    FROM trips
)
SELECT
    column_name, count(v) AS n, count(trip_id) - count(v) AS missing,
    count(*) FILTER (v = '') AS empty, count(*) FILTER (v <> trim(v, ' ')) AS padded,
    min(length(v))::INTEGER AS min_length, max(length(v))::INTEGER AS max_length
FROM named
LEFT JOIN stacked USING (place)
GROUP BY ALL
