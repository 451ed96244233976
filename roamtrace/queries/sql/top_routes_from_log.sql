-- using stored_flows = flow_summary
SELECT *
FROM top_multi_flows
