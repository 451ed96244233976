SELECT date_trunc('hour', local_time) AS hour_start, from_zone, zone AS to_zone, count(*) AS moves
FROM (
    SELECT *, lag(zone) OVER w AS from_zone, lag(local_time) OVER w AS left_at
    FROM stream_events
    WHERE on_time AND zone IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY local_time, seq)
)
WHERE from_zone <> zone AND local_time <= left_at + INTERVAL 600 SECOND
GROUP BY hour_start, from_zone, to_zone
