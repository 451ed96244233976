SELECT e.*, a.flow, a.local_time AS anchor_time
FROM person_events AS e
ASOF JOIN numbered_associations AS a
    ON e.run = a.run AND e.user_id = a.user_id AND e.local_time >= a.local_time
WHERE e.seq NOT IN (SELECT seq FROM judged_associations WHERE NOT kept)
    AND coalesce(
        e.local_time <= a.local_time + to_seconds((SELECT attach_limit_seconds FROM site_rules)),
        true
    )
