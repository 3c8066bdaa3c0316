-- Every value of the well-formed trip lines, with its column and whether it is written as that column's type.
WITH cells AS (
    SELECT file_name, line_no, unnest(cells) AS raw_value, unnest([
        'user_id', 'gender', 'start_ts', 'origin_id', 'origin_name', 'origin_lon', 'origin_lat', 'origin_address',
        'duration_text', 'end_ts', 'dest_id', 'dest_name', 'dest_lon', 'dest_lat', 'dest_address'
    ]) AS column_name
    FROM csv_fields
    WHERE delivery = 'trips' AND line_no <> 1 AND len(fields) = 15
)
SELECT *, CASE
    WHEN column_name LIKE '%_id'
        THEN regexp_full_match(raw_value, '[+-]?\d+') AND try_cast(raw_value AS BIGINT) IS NOT NULL
    WHEN column_name LIKE '%_lon' OR column_name LIKE '%_lat'
        THEN regexp_full_match(raw_value, '[+-]?(\d+\.?\d*|\.\d+)')
    WHEN column_name LIKE '%_ts'
        THEN strftime(try_cast(raw_value AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') IS NOT DISTINCT FROM raw_value
    ELSE true
END AS readable
FROM cells
