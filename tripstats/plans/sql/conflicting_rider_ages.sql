SELECT user_id, count(*) AS distinct_ages
FROM (SELECT DISTINCT user_id, age FROM registrations)
GROUP BY ALL
HAVING distinct_ages > 1
