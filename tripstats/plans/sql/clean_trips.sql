SELECT
    trip_id, user_id, gender, start_ts, origin_id, origin_name, origin_lon, origin_lat, origin_address,
    duration_clock, end_ts, dest_id, dest_name, dest_lon, dest_lat, dest_address, trip_date, minutes, weekday
FROM repaired_trips
