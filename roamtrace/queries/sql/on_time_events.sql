SELECT *
FROM live_events
WHERE on_time
