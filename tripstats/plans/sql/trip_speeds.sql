SELECT trip_id, user_id, metres, minutes, kmh FROM measured_trips
