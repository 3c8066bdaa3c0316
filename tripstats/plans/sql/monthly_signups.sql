WITH dated AS (
    SELECT user_id, trim(signup_text, ' ') AS signup, CASE
        WHEN regexp_full_match(signup, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d/\d\d/\d{4}')
        THEN try_strptime(signup, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d', '%d/%m/%Y'])
    END AS signup_ts
    FROM registrations
)
SELECT
    coalesce(strftime(signup_ts, '%Y-%m'), 'unknown') AS signup_month,
    count(*) AS registration_count,
    count(DISTINCT user_id) AS riders
FROM dated
GROUP BY ALL
