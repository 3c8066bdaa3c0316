WITH scaled AS (
    SELECT *, p_value * count(*) OVER () / row_number() OVER (ORDER BY p_value) AS ratio FROM slow_share_tests
)
SELECT
    origin_id, dest_id, n, slow_trips, p_value,
    min(ratio) OVER (ORDER BY p_value DESC) AS q_value,
    q_value <= 0.05 AS discovered
FROM scaled
