SELECT
    user_id, count(*) AS usable_trips, sum(metres) / 1000 AS total_km,
    1 / avg(1 / kmh) AS harmonic_kmh, total_km / sum(minutes / 60) AS weighted_kmh
FROM measured_trips
WHERE metres > 0 AND minutes > 0
GROUP BY user_id
