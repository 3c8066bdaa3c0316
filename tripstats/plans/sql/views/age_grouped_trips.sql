-- Every trip with its merged rider, and its age band or the reason why it has none.
WITH ridden AS (SELECT * FROM parsed_trips LEFT JOIN merged_riders USING (user_id)),
deciles AS (
    SELECT unnest(quantile_cont(age, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1])) AS point
    FROM ridden
    WHERE age <= 100
),
breaks AS (SELECT DISTINCT trunc(round(point, 1))::INTEGER AS low FROM deciles),
bands AS (SELECT low, lead(low) OVER (ORDER BY low) AS high FROM breaks)
SELECT
    t.*,
    CASE
        WHEN distinct_ages IS NULL THEN 'unregistered'
        WHEN age IS NULL OR age > 100 THEN 'no_age'
        ELSE coalesce('(' || low || ',' || high || ']', 'no_band')
    END AS age_group
FROM ridden t
LEFT JOIN bands ON t.age > low AND t.age <= high
