-- Grows each row's matches code by code; `reach` is where a pattern's earliest match ends.
WITH RECURSIVE matches (row_no, pattern, reach, support) AS (
    SELECT row_no, []::VARCHAR[], 0::BIGINT, 0::BIGINT FROM split_flows
    UNION ALL
    SELECT
        row_no, list_append(pattern, zone), min(step),
        count(*) OVER (PARTITION BY pattern, zone) AS n
    FROM matches
    JOIN passes USING (row_no)
    WHERE step > reach AND len(pattern) < 5
    GROUP BY row_no, pattern, zone
    QUALIFY 20 * n >= (SELECT count(zone_flow) FROM stored_flows)
)
SELECT DISTINCT
    array_to_string(m.pattern, ' → ') AS pattern,
    len(m.pattern)::INTEGER AS length,
    support,
    support / (SELECT count(zone_flow) FROM stored_flows) AS share
FROM matches AS m
WHERE len(m.pattern) >= 2
