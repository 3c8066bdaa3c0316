WITH listed AS (
    SELECT
        'registrations' AS table_name, unnest(range(1, 7))::INTEGER AS column_no,
        unnest(['reg_id', 'file_year', 'user_id', 'sex', 'age', 'signup_text']) AS column_name,
        unnest(['bigint', 'int', 'bigint', 'string', 'int', 'string']) AS data_type
    UNION ALL
    SELECT
        'route_responses', unnest(range(1, 8))::INTEGER,
        unnest(['response_id', 'fetched_at', 'origin_lat', 'origin_lon', 'dest_lat', 'dest_lon', 'body']),
        unnest(['bigint', 'timestamp_ntz', 'double', 'double', 'double', 'double', 'string'])
),
cells AS (
    SELECT
        unnest(['reg_id', 'file_year', 'user_id', 'age']) AS cell_of,
        unnest([reg_id, file_year, user_id, age]::DOUBLE[]) AS number
    FROM registrations
    UNION ALL BY NAME
    SELECT
        unnest(['response_id', 'origin_lat', 'origin_lon', 'dest_lat', 'dest_lon']) AS cell_of,
        nullif(unnest([response_id, origin_lat, origin_lon, dest_lat, dest_lon]::DOUBLE[]), 'NaN') AS number
    FROM route_responses
    UNION ALL BY NAME SELECT 'fetched_at' AS cell_of, epoch_us(fetched_at) AS micros FROM route_responses
    UNION ALL BY NAME SELECT 'signup_text' AS cell_of, signup_text AS words FROM registrations
    UNION ALL BY NAME SELECT 'body' AS cell_of, body AS words FROM route_responses
    UNION ALL BY NAME SELECT 'sex' AS cell_of, sex AS category FROM registrations
),
level_counts AS (SELECT cell_of, category, count(*) AS n FROM cells WHERE category IS NOT NULL GROUP BY ALL),
top_levels AS (
    SELECT
        cell_of AS column_name, count(*) AS levels, first(category ORDER BY n DESC, category) AS top_level,
        max(n) AS top_count
    FROM level_counts
    GROUP BY ALL
),
figures AS (
    SELECT
        table_name, column_no, column_name, data_type,
        count(cell_of) - count(number) - count(micros) - count(words) - count(category) AS missing,
        min(number) AS min_value, quantile_cont(number, 0.25) AS q1, quantile_cont(number, 0.5) AS median,
        favg(number) AS mean, quantile_cont(number, 0.75) AS q3, max(number) AS max_value,
        date_trunc('second', make_timestamp(min(micros))) AS min_ts,
        date_trunc('second', make_timestamp(floor(quantile_cont(micros, 0.25))::BIGINT)) AS q1_ts,
        date_trunc('second', make_timestamp(floor(quantile_cont(micros, 0.5))::BIGINT)) AS median_ts,
        date_trunc('second', make_timestamp((sum(micros) // count(micros))::BIGINT)) AS mean_ts,
        date_trunc('second', make_timestamp(floor(quantile_cont(micros, 0.75))::BIGINT)) AS q3_ts,
        date_trunc('second', make_timestamp(max(micros))) AS max_ts,
        if(column_name IN ('signup_text', 'body'), count(*) FILTER (words = ''), NULL) AS empty,
        if(column_name IN ('signup_text', 'body'), count(*) FILTER (words <> trim(words, ' ')), NULL) AS padded,
        min(length(words))::INTEGER AS min_length, max(length(words))::INTEGER AS max_length
    FROM listed
    LEFT JOIN cells ON cell_of = column_name
    GROUP BY table_name, column_no, column_name, data_type
)
SELECT * FROM figures LEFT JOIN top_levels USING (column_name)
