SELECT
    user_id,
    count(*) AS trip_count,
    count(*) FILTER (kmh > 0) AS usable_trips,
    1 / avg(1 / kmh) FILTER (kmh > 0) AS harmonic_kmh,
    sum(metres / 1000) FILTER (kmh > 0) / sum(minutes / 60) FILTER (kmh > 0) AS weighted_kmh
FROM measured_trips
GROUP BY ALL
