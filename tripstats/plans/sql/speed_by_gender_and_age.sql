SELECT
    gender, age_band, count(*) AS n,
    1 / avg(1 / kmh) AS harmonic_kmh, sum(metres / 1000) / sum(minutes / 60) AS weighted_kmh, avg(kmh) AS arithmetic_kmh
FROM measured_trips
JOIN last_registrations USING (user_id)
JOIN five_year_bands USING (age)
WHERE gender IN ('M', 'F') AND metres > 0 AND minutes > 0
GROUP BY ALL
