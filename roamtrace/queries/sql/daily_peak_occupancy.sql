-- The peak is reached when someone arrives or at midnight, so only these moments are counted.
WITH moments AS (
    SELECT start_time AS moment FROM stored_flows
    UNION
    SELECT unnest(range(date_trunc('day', start_time), end_time, INTERVAL 1 DAY)) FROM stored_flows
)
SELECT moment::DATE AS local_date, count(DISTINCT user_id) AS peak_users, moment AS peak_time
FROM moments
JOIN stored_flows ON start_time <= moment AND moment < end_time
GROUP BY moment
QUALIFY row_number() OVER (PARTITION BY local_date ORDER BY peak_users DESC, moment) = 1
