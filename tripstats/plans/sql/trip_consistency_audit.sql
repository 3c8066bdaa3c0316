SELECT
    strftime(start_ts, '%Y-%m') AS trip_month,
    count(*) AS trip_count,
    count(*) - count(DISTINCT (
        user_id, gender, start_ts, origin_id, origin_name, origin_lon, origin_lat, origin_address,
        duration_text, end_ts, dest_id, dest_name, dest_lon, dest_lat, dest_address
    )) AS repeated,
    count(*) FILTER (duration_text IS NULL) AS no_duration,
    count(duration_text) FILTER (seconds IS NULL) AS unreadable_duration,
    count(*) FILTER (end_ts IS NULL) AS no_end,
    count(*) FILTER (end_ts < start_ts) AS ends_before_start,
    count(*) FILTER (abs(epoch_us(end_ts) - epoch_us(start_ts) - seconds * 1e6) > 1e6) AS duration_mismatch
FROM parsed_trips
GROUP BY ALL
