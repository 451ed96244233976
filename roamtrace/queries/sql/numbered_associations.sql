SELECT
    run, seq, user_id, local_time,
    count(*) FILTER (opens) OVER (PARTITION BY run, user_id ORDER BY local_time) AS flow_no,
    user_id || printf('_flow%02d', flow_no) AS flow
FROM (
    SELECT
        *,
        coalesce(local_time > lag(local_time) OVER in_order + INTERVAL 600 SECOND, true) AS opens
    FROM judged_associations
    WHERE kept
    WINDOW in_order AS (PARTITION BY run, user_id ORDER BY local_time)
)
