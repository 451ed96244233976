-- The sections of the learned weekly report that do not depend on the forests.
-- using site_lines = reporting_week_lines
-- using clean_events = despiked_events
-- using stored_flows = flow_summary
SELECT *
FROM usage_report
WHERE section IN (
    'duration_distribution', 'unique_users_by_date', 'avg_duration', 'max_duration', 'flow_count'
)
