WITH profiled(place, column_name, source) AS (
    SELECT
        unnest(range(18)),
        unnest(logged || ['trip_date', 'minutes', 'weekday']),
        unnest(logged || ['start_ts', 'duration_text', 'start_ts'])
    FROM (SELECT [
        'user_id', 'gender', 'start_ts', 'origin_id', 'origin_name', 'origin_lon', 'origin_lat', 'origin_address',
        'duration_text', 'end_ts', 'dest_id', 'dest_name', 'dest_lon', 'dest_lat', 'dest_address'
    ] AS logged)
),
counts AS (
    SELECT p.place, p.column_name, count(*) FILTER (is_missing) AS missing, count(*) FILTER (NOT is_missing) AS present
    FROM profiled p
    LEFT JOIN missing_flags f ON f.column_name = p.source AND f.stage = 'before'
    GROUP BY ALL
)
SELECT
    column_name, missing,
    1 - missing / nullif(present, 0) AS completeness,
    present / nullif(present + missing, 0) AS present_fraction,
    (row_number() OVER (ORDER BY missing DESC, place))::INTEGER AS sort_position
FROM counts
