-- using site_lines = saved_lines
SELECT *
FROM flow_summary
