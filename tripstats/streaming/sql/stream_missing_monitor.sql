SELECT
    strftime(start_ts, '%Y-%m') AS trip_month, origin_name,
    count(*) AS trip_count,
    count(*) - count(origin_id) AS missing_id,
    count(*) - count(seconds) AS missing_duration,
    1 - missing_duration / nullif(count(seconds), 0) AS duration_completeness
FROM parsed_trips
GROUP BY trip_month, origin_name
