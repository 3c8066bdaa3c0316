SELECT (row_number() OVER (ORDER BY trip_id))::INTEGER AS row_position, trip_id, start_ts, duration_text
FROM trips
QUALIFY row_position <= 5
