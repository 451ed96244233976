-- using site_lines = exported_lines
-- using stored_flows = flow_summary
SELECT *
FROM usage_report
