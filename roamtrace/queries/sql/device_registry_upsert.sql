WITH compared AS (
    SELECT
        client_mac,
        r.user_id AS stored_user, r.seen_at AS stored_time,
        d.user_id AS logged_user, d.seen_at AS logged_time,
        CASE
            WHEN r.user_id IS NULL THEN 'inserted'
            WHEN d.seen_at > coalesce(r.seen_at, '-infinity') THEN 'updated'
            ELSE 'kept'
        END AS action
    FROM device_registry AS r
    FULL JOIN (SELECT * FROM device_identities WHERE client_mac IS NOT NULL) AS d USING (client_mac)
)
SELECT
    client_mac,
    CASE WHEN action = 'kept' THEN stored_user ELSE logged_user END AS user_id,
    CASE WHEN action = 'kept' THEN stored_time ELSE logged_time END AS seen_at,
    stored_user AS previous_user_id,
    action
FROM compared
