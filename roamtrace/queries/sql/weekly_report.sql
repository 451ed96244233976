-- using site_lines = reporting_week_lines
-- using stored_flows = flow_summary
SELECT *
FROM usage_report
