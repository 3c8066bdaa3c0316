SELECT file_name, line_no, '*' AS column_name, line_text AS raw_value
FROM csv_fields
WHERE delivery = 'trips' AND line_no <> 1 AND len(fields) IS DISTINCT FROM 15
UNION ALL
SELECT file_name, line_no, column_name, raw_value FROM trip_cells WHERE raw_value IS NOT NULL AND NOT readable
