-- The logged trips with their clock, duration, date and weekday.
SELECT
    *,
    nullif(regexp_extract(duration_text, '[0-9]{2}:[0-9]{2}:[0-9]{2}'), '') AS duration_clock,
    duration_clock[1:2]::INTEGER * 3600 + duration_clock[4:5]::INTEGER * 60 + duration_clock[7:8]::INTEGER AS seconds,
    seconds / 60 AS minutes,
    start_ts::DATE AS trip_date,
    (dayofweek(start_ts) + 1)::INTEGER AS weekday
FROM trips
