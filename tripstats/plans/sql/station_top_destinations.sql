SELECT
    origin_id,
    (row_number() OVER (PARTITION BY origin_id ORDER BY count(*) DESC, dest_id))::INTEGER AS dest_rank,
    dest_id,
    count(*) AS trip_count,
    count(*) / sum(count(*)) OVER (PARTITION BY origin_id) AS origin_share
FROM repaired_trips
WHERE origin_id <> dest_id
GROUP BY origin_id, dest_id
QUALIFY dest_rank <= 3
