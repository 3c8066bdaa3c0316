WITH patterns AS (
    SELECT stage, trip_id, string_agg(column_name, ',' ORDER BY place) AS pattern
    FROM missing_flags
    WHERE is_missing
    GROUP BY ALL
),
affected AS (
    SELECT stage, count(DISTINCT column_name)::INTEGER AS columns_with_missing
    FROM missing_flags
    WHERE is_missing
    GROUP BY ALL
)
SELECT stage, pattern, count(*) AS trip_count, columns_with_missing
FROM patterns
JOIN affected USING (stage)
GROUP BY ALL
