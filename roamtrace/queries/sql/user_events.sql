SELECT
    seq,
    user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY local_time, seq) AS position,
    user_type, local_time, event_type, client_mac, ap_name, band, rssi
FROM person_events
