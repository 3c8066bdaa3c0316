SELECT
    sex, age_band,
    count(DISTINCT r.user_id) AS riders,
    count(DISTINCT t.user_id) AS active_riders,
    count(t.trip_id) AS trip_count,
    trip_count / riders AS trips_per_rider
FROM last_registrations r
JOIN five_year_bands USING (age)
LEFT JOIN trips t ON t.user_id = r.user_id
WHERE sex IN ('M', 'F')
GROUP BY sex, age_band
