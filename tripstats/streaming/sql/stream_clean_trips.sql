WITH first_copies AS (SELECT * REPLACE (min(trip_id) AS trip_id) FROM trips GROUP BY ALL)
SELECT user_id, start_ts, trip_date, origin_id, dest_id, minutes
FROM repaired_trips
WHERE trip_id IN (SELECT trip_id FROM first_copies)
