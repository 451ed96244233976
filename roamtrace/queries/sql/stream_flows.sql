-- using person_events = on_time_events
-- using site_rules = live_rules
SELECT * EXCLUDE (flow)
FROM flow_summary
