SELECT start_time::DATE AS start_date, count(DISTINCT user_id) AS users
FROM stored_flows
GROUP BY start_date
