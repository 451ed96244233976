SELECT 1 AS stage_no, 'parsed' AS stage, count(*) AS n FROM parse_log_lines
UNION ALL
SELECT 2, 'complete', count(*)
FROM parse_log_lines
WHERE local_time IS NOT NULL AND ap_name IS NOT NULL AND band IS NOT NULL AND rssi IS NOT NULL
UNION ALL
SELECT 3, 'identified', count(*) FROM user_events
UNION ALL
SELECT 4, 'debounced', count(*)
FROM user_events
WHERE seq NOT IN (SELECT seq FROM debounce_associations WHERE NOT kept)
UNION ALL
SELECT 5, 'attached', count(*) FROM attach_events
UNION ALL
SELECT 6, 'despiked', count(*) FROM flag_spikes WHERE NOT removed
UNION ALL
SELECT 7, 'located', count(*) FROM located_events
UNION ALL
SELECT 8, 'flows', count(DISTINCT flow) FROM located_events
UNION ALL
SELECT 9, 'positive_flows', count(*) FROM flow_summary
