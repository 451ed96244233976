SELECT
    zone,
    slot_start,
    count(DISTINCT user_id) AS users,
    sum(
        epoch_us(least(leave_time, slot_start + INTERVAL 15 MINUTE))
        - epoch_us(greatest(enter_time, slot_start))
    ) / 1e6 AS person_seconds,
    person_seconds / 900 AS avg_present
FROM (
    SELECT
        *,
        unnest(range(time_bucket(INTERVAL 15 MINUTE, enter_time), leave_time, INTERVAL 15 MINUTE))
            AS slot_start
    FROM zone_stays
    WHERE seconds > 0
)
GROUP BY zone, slot_start
