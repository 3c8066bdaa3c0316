-- Four times a quartile is a whole number of microseconds, so nothing is rounded before the last step.
WITH named AS (SELECT unnest(range(3)) AS place, unnest(['start_ts', 'end_ts', 'trip_date']) AS column_name),
stacked AS (
    SELECT trip_id, unnest(range(3)) AS place, epoch_us(unnest([start_ts, end_ts, trip_date::TIMESTAMP]))::HUGEINT AS v
    FROM parsed_trips
),
sorted AS (
    SELECT column_name, count(v) AS n, count(trip_id) - count(v) AS missing, sum(v) AS total, list(v ORDER BY v) AS vs
    FROM named
    LEFT JOIN stacked USING (place)
    GROUP BY ALL
),
ratios AS (
    SELECT *, [
        [vs[p // 4 + 1] * (4 - p % 4) + vs[(p + 3) // 4 + 1] * (p % 4), 4000000]
        FOR p IN [(n - 1) * k FOR k IN range(5)]
    ] || [[total, n * 1000000]] AS parts
    FROM sorted
),
floored AS (
    SELECT *, [make_timestamp(((r[1] // r[2] - (r[1] % r[2] < 0)::INTEGER) * 1000000)::BIGINT) FOR r IN parts] AS t
    FROM ratios
)
SELECT
    column_name, n, missing,
    t[1] AS min_ts, t[2] AS q1_ts, t[3] AS median_ts, t[6] AS mean_ts, t[4] AS q3_ts, t[5] AS max_ts
FROM floored
