SELECT origin_id, dest_id, n, slow_trips, slow_trips / n AS slow_share, p_value FROM slow_share_tests
