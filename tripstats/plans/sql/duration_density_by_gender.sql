WITH durations AS (
    SELECT gender, minutes, count(*) AS copies FROM parsed_trips WHERE minutes IS NOT NULL GROUP BY ALL
),
genders AS (
    SELECT
        gender, min(minutes) AS low, max(minutes) AS high,
        0.9 * count(minutes) ** -0.2 * least(
            stddev_samp(minutes), nullif(quantile_cont(seconds, 0.75) - quantile_cont(seconds, 0.25), 0) / 60 / 1.34
        ) AS bandwidth
    FROM parsed_trips
    WHERE gender IN ('M', 'F')
    GROUP BY gender
    HAVING low < high
),
grid AS (SELECT *, unnest(range(1, 513))::INTEGER AS point_no FROM genders),
points AS (SELECT *, low + (high - low) * (point_no - 1) / 511 AS x FROM grid),
curves AS (
    SELECT
        gender, point_no, x, bandwidth,
        sum(copies * exp(-(((x - minutes) / bandwidth) ** 2) / 2)) / sum(copies) / bandwidth / sqrt(2 * pi()) AS height
    FROM points
    JOIN durations USING (gender)
    GROUP BY gender, point_no, x, bandwidth
)
SELECT gender, point_no, x, bandwidth, if(height < 1e-12, 0, height) AS density FROM curves
