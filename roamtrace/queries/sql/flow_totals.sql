SELECT
    round_even(sum(micros) / 1e6 / count(*) * 100, 0) / 100 AS avg_duration,
    round_even(max(micros) / 1e6 * 100, 0) / 100 AS max_duration,
    count(*) AS flow_count
FROM split_flows
