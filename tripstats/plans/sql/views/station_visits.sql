-- One row per trip and distinct known station among its ends.
SELECT trip_id, user_id, trip_date, origin_id AS station_id FROM repaired_trips WHERE origin_id IS NOT NULL
UNION
SELECT trip_id, user_id, trip_date, dest_id FROM repaired_trips WHERE dest_id IS NOT NULL
