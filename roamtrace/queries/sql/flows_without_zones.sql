-- The part of the learned flow summary that does not depend on the forests.
-- using clean_events = despiked_events
SELECT * EXCLUDE (zone_flow)
FROM flow_summary
