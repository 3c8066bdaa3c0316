SELECT trip_date, weekday, dayname(trip_date) AS weekday_name, count(*) AS trip_count FROM parsed_trips GROUP BY ALL
