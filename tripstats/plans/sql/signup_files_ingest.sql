WITH picked AS (
    SELECT
        file_name, line_no,
        cells[list_position(header, 'user_id')] AS user_text, cells[list_position(header, 'sex')] AS sex,
        cells[list_position(header, 'age')] AS age_text, cells[list_position(header, 'signup')] AS signup
    FROM signup_rows
)
SELECT
    file_name, line_no,
    try_cast(regexp_extract(file_name, '\d{4}') AS INTEGER) AS file_year,
    CASE WHEN regexp_full_match(user_text, '[+-]?\d+') THEN try_cast(user_text AS BIGINT) END AS user_id,
    sex,
    CASE WHEN regexp_full_match(age_text, '[+-]?\d+') THEN try_cast(age_text AS INTEGER) END AS age,
    CASE WHEN regexp_full_match(signup, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d/\d\d/\d{4}')
        THEN try_strptime(signup, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d', '%d/%m/%Y'])
    END AS signup_ts
FROM picked
