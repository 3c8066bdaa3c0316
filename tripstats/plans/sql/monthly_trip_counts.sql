SELECT month(start_ts)::INTEGER AS month_no, monthname(start_ts) AS month_name, count(*) AS trip_count
FROM trips
GROUP BY ALL
