-- Each route's slow trips, and the binomial probability of no more than these, summed term by term.
WITH counts AS (
    SELECT origin_id, dest_id, count(*) AS n, count(*) FILTER (minutes > 15) AS slow_trips FROM route_trips GROUP BY ALL
),
terms AS (SELECT *, unnest(range(slow_trips + 1)) AS k FROM counts)
SELECT
    origin_id, dest_id, n, slow_trips,
    least(1, greatest(2.2e-16, sum(
        exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * ln(0.2) + (n - k) * ln(0.8))
    ))) AS p_value
FROM terms
GROUP BY ALL
