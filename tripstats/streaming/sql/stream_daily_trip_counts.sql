SELECT start_ts::DATE AS trip_date, count(*) AS trip_count FROM trips GROUP BY ALL
