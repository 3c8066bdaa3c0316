-- The distinct real dates in the well-formed feeds.
WITH records AS (
    SELECT feed_year, unnest(json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]')) AS record
    FROM holiday_feeds
)
SELECT DISTINCT try(make_date(feed_year, (record ->> 'mes')::INTEGER, (record ->> 'dia')::INTEGER)) AS holiday_date
FROM records
WHERE json_type(record, '$.mes') LIKE '%BIGINT' AND json_type(record, '$.dia') LIKE '%BIGINT'
    AND holiday_date IS NOT NULL
