-- The trips with an age, and the band between two deciles in which that age lies.
WITH deciles AS (
    SELECT unnest(quantile_cont(age, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1])) AS point FROM aged_trips
),
breaks AS (SELECT DISTINCT trunc(round(point, 1))::INTEGER AS low FROM deciles),
bands AS (SELECT low, lead(low) OVER (ORDER BY low) AS high, row_number() OVER (ORDER BY low) AS band_no FROM breaks)
SELECT t.*, band_no::INTEGER AS band_no, '(' || low || ',' || high || ']' AS age_band
FROM aged_trips t
LEFT JOIN bands ON t.age > low AND t.age <= high
