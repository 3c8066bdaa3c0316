SELECT trip_id, user_id, start_ts, trip_date
FROM parsed_trips
WHERE trip_date NOT IN (SELECT holiday_date FROM holidays)
