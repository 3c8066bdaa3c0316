SELECT station_id, trip_date, count(*) AS trip_count, (trip_date >= DATE '2018-05-17')::INTEGER AS after_opening
FROM station_visits
GROUP BY station_id, trip_date
