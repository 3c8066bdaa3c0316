-- The typed values of each well-formed trip line.
WITH lines AS (
    SELECT file_name, line_no, map(list(column_name), list(if(readable, raw_value, NULL))) AS v
    FROM trip_cells
    GROUP BY ALL
)
SELECT
    file_name, v['user_id']::BIGINT AS user_id, v['gender'] AS gender, v['start_ts']::TIMESTAMP AS start_ts,
    v['origin_id']::BIGINT AS origin_id, v['origin_name'] AS origin_name,
    v['origin_lon']::DOUBLE AS origin_lon, v['origin_lat']::DOUBLE AS origin_lat, v['origin_address'] AS origin_address,
    v['duration_text'] AS duration_text, v['end_ts']::TIMESTAMP AS end_ts,
    v['dest_id']::BIGINT AS dest_id, v['dest_name'] AS dest_name,
    v['dest_lon']::DOUBLE AS dest_lon, v['dest_lat']::DOUBLE AS dest_lat, v['dest_address'] AS dest_address
FROM lines
