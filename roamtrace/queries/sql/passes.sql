-- One row per code of every path.
SELECT *, unnest(codes) AS zone, generate_subscripts(codes, 1) AS step
FROM split_flows
