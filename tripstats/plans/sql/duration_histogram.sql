-- A bin is span / steps seconds wide.
WITH width AS (
    SELECT
        min(seconds) AS least_value,
        if(max(seconds) > min(seconds), max(seconds) - min(seconds), 6) AS span,
        if(max(seconds) > min(seconds), 79, 1) AS steps
    FROM parsed_trips
),
placed AS (
    SELECT
        (2 * seconds * steps - span) / (2 * span) AS edges,
        if(seconds = least_value, floor(edges) + 1, ceil(edges)) AS k
    FROM parsed_trips, width
),
bins AS (SELECT unnest(range(min(k)::BIGINT, max(k)::BIGINT + 1)) AS bin_no FROM placed)
SELECT
    bin_no, (bin_no - 0.5) * (span / steps / 60) AS bin_low, (bin_no + 0.5) * (span / steps / 60) AS bin_high,
    (SELECT count(*) FROM placed WHERE k = bin_no) AS trip_count
FROM bins, width
