SELECT
    time_bucket(INTERVAL 5 MINUTE, local_time) - to_minutes(minutes_back) AS window_start,
    user_type,
    count(DISTINCT user_id) AS users
FROM (SELECT *, unnest([0, 5, 10]) AS minutes_back FROM on_time_events WHERE "inout" = '내부')
GROUP BY window_start, user_type
