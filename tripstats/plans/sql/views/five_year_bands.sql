-- The band of each age from 16 to 100.
SELECT unnest(range(low + 1, low + 6)) AS age, '(' || low || ',' || (low + 5) || ']' AS age_band
FROM range(15, 100, 5) AS breaks(low)
