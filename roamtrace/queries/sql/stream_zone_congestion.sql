SELECT
    time_bucket(INTERVAL 10 MINUTE, local_time) AS window_start,
    zone,
    count(*) AS event_count,
    count(DISTINCT user_id) AS users
FROM stream_events
WHERE on_time AND zone IS NOT NULL
GROUP BY window_start, zone
