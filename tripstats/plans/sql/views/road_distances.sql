-- Each directed route's latest usable answer.
WITH answers AS (
    SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.rows[0].elements[0].distance.value') AS found
    FROM route_responses
    WHERE origin_lat IS NOT NULL AND origin_lon IS NOT NULL AND dest_lat IS NOT NULL AND dest_lon IS NOT NULL
)
SELECT origin_lat, origin_lon, dest_lat, dest_lon, found::BIGINT AS metres, response_id, fetched_at
FROM answers
WHERE json_type(found) LIKE '%BIGINT'
QUALIFY row_number() OVER (
    PARTITION BY origin_lat, origin_lon, dest_lat, dest_lon ORDER BY fetched_at DESC, response_id DESC
) = 1
