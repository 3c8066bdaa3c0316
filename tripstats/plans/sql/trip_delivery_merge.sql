WITH inserted AS (
    SELECT user_id, start_ts, origin_name
    FROM delivered_trips
    WHERE user_id IS NOT NULL AND start_ts IS NOT NULL AND origin_name IS NOT NULL AND dest_name IS NOT NULL
    EXCEPT
    SELECT user_id, start_ts, trim(origin_name, ' ') FROM trips
),
merged AS (SELECT start_ts, false AS is_new FROM trips UNION ALL SELECT start_ts, true FROM inserted)
SELECT
    start_ts::DATE AS trip_date,
    count(*) FILTER (NOT is_new) AS logged_trips,
    count(*) FILTER (is_new) AS inserted_trips,
    count(*) AS total_trips
FROM merged
GROUP BY ALL
