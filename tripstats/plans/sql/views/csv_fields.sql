-- The distinct non-blank lines of both deliveries. Their trimmed fields are null if the quoting is malformed, and
-- "cells" are the fields with the null markers removed.
WITH lines AS (
    SELECT 'trips' AS delivery, file_name, line_no, line_text FROM trip_csv_lines
    UNION
    SELECT 'signups', file_name, line_no, if(line_no = 1, ltrim(line_text, chr(65279)), line_text) FROM signup_csv_lines
),
split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        trim(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), ' ')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS fields
    FROM lines
    WHERE trim(line_text, ' ') <> ''
)
SELECT *, [nullif(nullif(field, ''), 'NA') FOR field IN fields] AS cells FROM split
