SELECT * EXCLUDE (run)
FROM built_flows
