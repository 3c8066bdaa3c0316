WITH speeds AS (SELECT gender, kmh FROM measured_trips WHERE gender IN ('M', 'F') AND kmh > 0),
genders AS (
    SELECT
        gender, min(kmh) AS low, max(kmh) AS high,
        0.9 * count(*) ** -0.2 * least(
            stddev_samp(kmh), nullif(quantile_cont(kmh, 0.75) - quantile_cont(kmh, 0.25), 0) / 1.34
        ) AS bandwidth
    FROM speeds
    GROUP BY gender
    HAVING low < high
),
grid AS (SELECT *, unnest(range(1, 513))::INTEGER AS point_no FROM genders),
points AS (SELECT *, low + (high - low) * (point_no - 1) / 511 AS x FROM grid)
SELECT
    gender, point_no, x, bandwidth,
    avg(exp(-(((x - kmh) / bandwidth) ** 2) / 2)) / bandwidth / sqrt(2 * pi()) AS density
FROM points
JOIN speeds USING (gender)
GROUP BY gender, point_no, x, bandwidth
