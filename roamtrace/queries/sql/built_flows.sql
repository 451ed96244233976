SELECT
    run, flow, user_id,
    min(local_time) AS start_time,
    max(local_time) AS end_time,
    CASE WHEN 2 * count_if(user_type = '외부인') > count(*) THEN '외부인' ELSE '내부인' END
        AS user_type,
    string_agg(zone, ' → ' ORDER BY local_time, seq) FILTER (new_zone) AS zone_flow,
    string_agg("inout", ' → ' ORDER BY local_time, seq) FILTER (new_side) AS inout_flow,
    strftime(make_timestamp(epoch_us(end_time) - epoch_us(start_time)), '%H:%M:%S') AS duration
FROM (
    SELECT
        *,
        zone IS DISTINCT FROM lag(zone) OVER w AS new_zone,
        "inout" IS DISTINCT FROM lag("inout") OVER w AS new_side
    FROM clean_events
    WINDOW w AS (PARTITION BY run, flow ORDER BY local_time, seq)
)
GROUP BY run, flow, user_id
HAVING end_time > start_time
