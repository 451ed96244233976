-- using site_lines = lines_by_week
SELECT
    run AS week_start,
    line_count,
    count(flow) AS flow_count,
    count(DISTINCT user_id) AS users,
    round_even(sum(micros) / 1e6 / count(flow) * 100, 0) / 100 AS avg_duration,
    round_even(max(micros) / 1e6 * 100, 0) / 100 AS max_duration
FROM (SELECT run, count(*) AS line_count FROM site_lines GROUP BY run)
LEFT JOIN (SELECT *, epoch_us(end_time) - epoch_us(start_time) AS micros FROM built_flows)
    USING (run)
GROUP BY run, line_count
