-- Each rider's last age among the registrations and the delivered sign-ups.
WITH delivered AS (
    SELECT
        file_name, line_no, try_cast(regexp_extract(file_name, '\d{4}') AS INTEGER) AS file_year,
        cells[list_position(header, 'user_id')] AS user_text, cells[list_position(header, 'age')] AS age_text
    FROM signup_rows
),
records AS (
    SELECT user_id, age, file_year, false AS is_delivered, '' AS file_name, reg_id AS place FROM registrations
    UNION ALL
    SELECT
        CASE WHEN regexp_full_match(user_text, '[+-]?\d+') THEN try_cast(user_text AS BIGINT) END,
        CASE WHEN regexp_full_match(age_text, '[+-]?\d+') THEN try_cast(age_text AS INTEGER) END,
        file_year, true, file_name, line_no
    FROM delivered
)
SELECT
    user_id, last(age ORDER BY file_year, is_delivered, file_name, place) AS age,
    count(DISTINCT coalesce(age::VARCHAR, 'none')) AS distinct_ages, bool_and(is_delivered) AS recovered
FROM records
WHERE user_id IS NOT NULL AND file_year IS NOT NULL
GROUP BY user_id
