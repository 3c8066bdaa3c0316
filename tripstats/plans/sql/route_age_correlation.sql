SELECT
    origin_id, dest_id, count(*) AS n,
    CASE WHEN min(age) < max(age) AND min(seconds) < max(seconds) THEN corr(age, seconds) END AS correlation
FROM aged_trips
WHERE origin_id IS NOT NULL AND dest_id IS NOT NULL AND seconds IS NOT NULL
GROUP BY origin_id, dest_id
