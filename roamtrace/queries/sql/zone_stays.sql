WITH marked AS (
    SELECT
        *,
        zone IS DISTINCT FROM lag(zone) OVER (PARTITION BY flow ORDER BY local_time, seq) AS enters
    FROM located_events
), numbered AS (
    SELECT *, count(*) FILTER (enters) OVER (PARTITION BY flow ORDER BY local_time, seq) AS stay_no
    FROM marked
)
SELECT
    flow, stay_no, user_id, zone,
    min(local_time) AS enter_time,
    coalesce(lead(min(local_time)) OVER (PARTITION BY flow ORDER BY stay_no), max(local_time))
        AS leave_time,
    (epoch_us(leave_time) - epoch_us(enter_time)) / 1e6 AS seconds,
    count(*) AS event_count
FROM numbered
GROUP BY flow, stay_no, user_id, zone
