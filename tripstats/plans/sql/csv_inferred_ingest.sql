WITH first_lines AS (
    SELECT 'trips' AS delivery, file_name, line_text FROM trip_csv_lines WHERE line_no = 1
    UNION
    SELECT 'signups', file_name, line_text FROM signup_csv_lines WHERE line_no = 1
),
unmarked AS (SELECT *, ltrim(line_text, chr(65279)) || ',' AS text FROM first_lines),
named AS (
    SELECT delivery, file_name, [
        trim(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), ' ')
        FOR field IN regexp_extract_all(text, '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS header
    FROM unmarked
    WHERE regexp_full_match(text, '(("([^"]|"")*"|[^",]*),)+')
),
headers AS (
    SELECT *, array_to_string(list_sort(header), ',') AS layout
    FROM named
    WHERE NOT list_contains(header, '') AND list_unique(header) = len(header)
),
cells AS (
    SELECT layout, unnest(header) AS column_name, unnest(cells) AS cell
    FROM csv_fields
    JOIN headers USING (delivery, file_name)
    WHERE line_no <> 1 AND len(fields) = len(header)
),
readings AS (
    SELECT *,
        CASE WHEN regexp_full_match(cell, '-?\d{1,18}') THEN try_cast(cell AS DOUBLE) END AS as_bigint,
        CASE WHEN regexp_full_match(cell, '-?\d{1,18}(\.\d+)?([eE][+-]?\d+)?') THEN try_cast(cell AS DOUBLE) END
            AS as_double,
        try_cast(cell AS TIMESTAMP) AS moment,
        CASE WHEN cell = strftime(moment, '%Y-%m-%d') THEN moment END AS as_date,
        CASE WHEN cell = strftime(moment, '%Y-%m-%d %H:%M:%S') THEN moment ELSE as_date END AS as_timestamp
    FROM cells
),
chosen AS (
    SELECT layout, column_name, CASE
        WHEN count(cell) = 0 THEN 'empty'
        WHEN 100 * count(as_bigint) >= 99 * count(cell) THEN 'bigint'
        WHEN 100 * count(as_double) >= 99 * count(cell) THEN 'double'
        WHEN 100 * count(as_date) >= 99 * count(cell) THEN 'date'
        WHEN 100 * count(as_timestamp) >= 99 * count(cell) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type
    FROM (SELECT DISTINCT layout, unnest(header) AS column_name FROM headers)
    LEFT JOIN readings USING (layout, column_name)
    GROUP BY layout, column_name
),
typed AS (
    SELECT chosen.*, readings.layout IS NOT NULL AS is_row, cell,
        CASE inferred_type WHEN 'bigint' THEN as_bigint WHEN 'double' THEN as_double END AS number,
        CASE inferred_type WHEN 'date' THEN as_date WHEN 'timestamp' THEN as_timestamp END AS ts,
        CASE inferred_type WHEN 'string' THEN cell END AS text
    FROM chosen
    LEFT JOIN readings USING (layout, column_name)
)
SELECT layout, column_name, inferred_type, count(*) FILTER (is_row) AS row_count,
    count(number) + count(ts) + count(text) AS filled, count(cell) - filled AS misfits,
    min(number) AS min_number, max(number) AS max_number, min(ts) AS min_ts, max(ts) AS max_ts
FROM typed
GROUP BY layout, column_name, inferred_type
