SELECT seq, user_id, flow, user_type, local_time, ap_name, "inout", zone
FROM clean_events
