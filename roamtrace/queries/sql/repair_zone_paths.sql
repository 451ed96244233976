-- Lists every walk that visits no zone twice, and takes the best for each pair of zones.
WITH RECURSIVE walks (walk) AS (
    SELECT [from_zone, to_zone] FROM zone_links WHERE from_zone <> to_zone
    UNION ALL
    SELECT list_append(walk, to_zone)
    FROM walks
    JOIN zone_links ON from_zone = walk[-1]
    WHERE NOT list_contains(walk, to_zone)
), best AS (
    SELECT walk[1] AS origin, walk[-1] AS destination, walk[2:-2] AS via
    FROM walks
    QUALIFY row_number() OVER (PARTITION BY origin, destination ORDER BY len(walk), walk) = 1
)
SELECT
    flow,
    week_start,
    string_agg(array_to_string([zone] || coalesce(via, []), ' → '), ' → ' ORDER BY step)
        AS repaired_flow,
    coalesce(sum(len(via)), 0)::BIGINT AS inserted,
    count(*) FILTER (via IS NULL AND zone <> codes[step + 1]) AS unreachable
FROM passes
LEFT JOIN best ON origin = zone AND destination = codes[step + 1]
GROUP BY row_no, flow, week_start
