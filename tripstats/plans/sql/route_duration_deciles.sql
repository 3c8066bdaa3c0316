WITH routes AS (
    SELECT
        origin_id, dest_id, count(*) AS n,
        quantile_cont(seconds, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1]) AS points
    FROM route_trips
    GROUP BY ALL
)
SELECT origin_id, dest_id, unnest(range(11))::INTEGER AS decile, n, round(unnest(points), 1) / 60 AS minutes FROM routes
