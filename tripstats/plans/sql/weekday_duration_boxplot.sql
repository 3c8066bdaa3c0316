WITH boxes AS (SELECT weekday, quantile_cont(seconds, [0.25, 0.5, 0.75]) AS q FROM parsed_trips GROUP BY ALL),
marked AS (
    SELECT *, seconds BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM parsed_trips
    JOIN boxes USING (weekday)
    WHERE seconds IS NOT NULL
)
SELECT
    weekday, count(*) AS n, min(minutes) FILTER (inside) AS whisker_low,
    q[1] / 60 AS q1, q[2] / 60 AS median, q[3] / 60 AS q3,
    max(minutes) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS beyond_whiskers
FROM marked
GROUP BY weekday, q
