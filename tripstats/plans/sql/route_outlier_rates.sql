WITH fences AS (
    SELECT origin_id, dest_id, 2.5 * quantile_cont(seconds, 0.75) - 1.5 * quantile_cont(seconds, 0.25) AS own_fence
    FROM route_trips
    GROUP BY ALL
)
SELECT
    origin_id, dest_id, count(*) AS n, own_fence / 60 AS route_fence,
    count(*) FILTER (seconds > own_fence) AS route_outliers,
    route_outliers / n AS outlier_rate,
    count(*) FILTER (seconds > (SELECT fence FROM network_fence)) AS network_outliers
FROM route_trips
JOIN fences USING (origin_id, dest_id)
GROUP BY origin_id, dest_id, own_fence
