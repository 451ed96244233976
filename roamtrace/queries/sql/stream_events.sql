SELECT
    seq, local_time, user_id, user_type, event_type, client_mac, ap_name, band, "inout",
    CASE WHEN "inout" = '외부' THEN outside_zone ELSE inside_zone END AS zone,
    on_time
FROM live_events
LEFT JOIN access_points USING (ap_name)
