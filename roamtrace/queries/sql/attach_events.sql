SELECT seq, user_id, local_time, event_type, flow, anchor_time
FROM attached_events
