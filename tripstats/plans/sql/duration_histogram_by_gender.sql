WITH placed AS (
    SELECT
        gender,
        (seconds - 90) / 180 AS edges,
        if(seconds = min(seconds) OVER (PARTITION BY gender), floor(edges) + 1, ceil(edges))::BIGINT AS bin_no
    FROM parsed_trips
    WHERE gender IN ('M', 'F') AND seconds IS NOT NULL
),
bins AS (SELECT gender, count(*) AS n, unnest(range(min(bin_no), max(bin_no) + 1)) AS bin_no FROM placed GROUP BY 1)
SELECT
    gender, bin_no, (3 * bin_no - 1.5)::DOUBLE AS bin_low, (3 * bin_no + 1.5)::DOUBLE AS bin_high,
    count(edges) AS trip_count, trip_count / (3 * n) AS density
FROM bins
LEFT JOIN placed USING (gender, bin_no)
GROUP BY gender, bin_no, n
