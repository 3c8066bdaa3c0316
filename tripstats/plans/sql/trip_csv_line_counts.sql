WITH files AS (SELECT file_name, count(*) AS delivered, count(DISTINCT line_no) AS lines FROM trip_csv_lines GROUP BY 1)
SELECT
    files.file_name, delivered, delivered - lines AS repeated, lines - count(line_no) AS skipped,
    count(line_no) FILTER (len(fields) IS DISTINCT FROM 15) AS quarantined,
    count(line_no) FILTER (len(fields) = 15) AS accepted
FROM files
LEFT JOIN csv_fields c ON c.file_name = files.file_name AND delivery = 'trips' AND line_no <> 1
GROUP BY files.file_name, delivered, lines
