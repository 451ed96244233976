-- using site_lines = lines_by_week
SELECT * FROM flow_archive WHERE week_start <> DATE '2024-03-04'
UNION ALL
SELECT * EXCLUDE (run), run FROM built_flows WHERE run = DATE '2024-03-04'
