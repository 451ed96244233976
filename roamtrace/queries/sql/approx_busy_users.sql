SELECT
    local_time::DATE AS event_date,
    user_id,
    (sum(count(*)) OVER (PARTITION BY event_date))::BIGINT AS day_events,
    count(*) AS approx_events
FROM user_events
GROUP BY event_date, user_id
QUALIFY 100 * approx_events >= day_events
