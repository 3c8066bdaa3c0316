SELECT user_id, count(*) AS trip_count, min(start_ts) AS first_start_ts, max(start_ts) AS last_start_ts
FROM trips
WHERE user_id NOT IN (SELECT user_id FROM registrations)
GROUP BY ALL
