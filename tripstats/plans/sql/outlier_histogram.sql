WITH placed AS (
    SELECT (seconds - 90) / 180 AS edges, if(seconds = min(seconds) OVER (), floor(edges) + 1, ceil(edges)) AS k
    FROM parsed_trips
    WHERE seconds > (SELECT fence FROM network_fence)
),
bins AS (SELECT unnest(range(min(k)::BIGINT, max(k)::BIGINT + 1)) AS bin_no FROM placed)
SELECT bin_no, (3 * bin_no - 1.5)::DOUBLE AS bin_low, (3 * bin_no + 1.5)::DOUBLE AS bin_high, count(k) AS trip_count
FROM bins
LEFT JOIN placed ON k = bin_no
GROUP BY bin_no
