-- using site_rules = guarded_rules
SELECT *
FROM flow_summary
