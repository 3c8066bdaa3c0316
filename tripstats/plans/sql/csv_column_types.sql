WITH named AS (
    SELECT file_name, generate_subscripts(fields, 1)::INTEGER AS column_no, unnest(fields) AS column_name
    FROM csv_fields
    WHERE delivery = 'signups' AND line_no = 1
),
cells AS (SELECT file_name, generate_subscripts(cells, 1) AS column_no, unnest(cells) AS cell FROM signup_rows),
filled AS (
    SELECT *, coalesce(strftime(try_cast(cell AS TIMESTAMP), '%Y-%m-%d %H:%M:%S'), '') AS as_time
    FROM cells
    WHERE cell IS NOT NULL
)
SELECT file_name, named.column_no, column_name, count(cell) AS filled, CASE
    WHEN count(cell) = 0 THEN 'empty'
    WHEN bool_and(regexp_full_match(cell, '-?\d{1,18}')) THEN 'bigint'
    WHEN bool_and(regexp_full_match(cell, '-?\d{1,18}(\.\d+)?')) THEN 'double'
    WHEN bool_and(cell = as_time[1:10]) THEN 'date'
    WHEN bool_and(cell IN (as_time[1:10], as_time)) THEN 'timestamp'
    ELSE 'string'
END AS inferred_type
FROM named
LEFT JOIN filled USING (file_name, column_no)
GROUP BY file_name, named.column_no, column_name
