-- The upper fence of all durations, in seconds, where it is exact.
SELECT 2.5 * quantile_cont(seconds, 0.75) - 1.5 * quantile_cont(seconds, 0.25) AS fence FROM parsed_trips
