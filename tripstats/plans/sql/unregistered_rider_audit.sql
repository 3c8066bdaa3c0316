WITH marked AS (SELECT user_id, user_id NOT IN (SELECT user_id FROM registrations) AS unregistered FROM trips)
SELECT
    count(DISTINCT user_id) AS riders,
    count(DISTINCT user_id) FILTER (unregistered) AS unregistered_riders,
    count(*) AS trip_count,
    count(*) FILTER (unregistered) AS unregistered_trips
FROM marked
