SELECT
    grouping(user_type, weekday, start_hour)::INTEGER AS rolled_up,
    user_type, weekday, start_hour,
    count(*) AS flows,
    count(DISTINCT user_id) AS users,
    avg(micros) / 1e6 AS avg_seconds
FROM (
    SELECT *, isodow(start_time)::INTEGER AS weekday, hour(start_time)::INTEGER AS start_hour
    FROM split_flows
)
GROUP BY CUBE (user_type, weekday, start_hour)
HAVING count(*) > 0
