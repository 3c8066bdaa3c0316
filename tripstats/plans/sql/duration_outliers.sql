SELECT trip_id, user_id, start_ts, minutes, fence / 60 AS fence FROM parsed_trips JOIN network_fence ON seconds > fence
