SELECT
    user_id,
    local_time AS last_seen,
    zone,
    ap_name,
    event_type IS DISTINCT FROM 'disassociation' AS connected
FROM stream_events
WHERE zone IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY local_time DESC, seq DESC) = 1
