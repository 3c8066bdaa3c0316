SELECT
    'gender' AS column_name,
    if(gender IS NULL, 0, row_number() OVER (ORDER BY gender NULLS LAST))::INTEGER AS level_no,
    gender AS level_name,
    count(*) AS trip_count
FROM trips
GROUP BY gender
UNION ALL
SELECT 'weekday', weekday, dayname(start_ts), count(*) FROM parsed_trips GROUP BY ALL
