-- The repaired trips that have a route and a duration.
SELECT * FROM repaired_trips WHERE origin_id IS NOT NULL AND dest_id IS NOT NULL AND seconds IS NOT NULL
