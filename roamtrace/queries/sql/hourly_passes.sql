SELECT zone, date_trunc('hour', start_time) AS hour_start, count(*) AS passes
FROM passes
GROUP BY zone, hour_start
