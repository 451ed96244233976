SELECT
    start_time::DATE AS start_date,
    user_type,
    count(*) FILTER (outside AND NOT inside) AS outside_only,
    count(*) FILTER (inside AND NOT outside) AS inside_only,
    count(*) FILTER (inside AND outside) AS both_sides,
    count(*) - outside_only - inside_only - both_sides AS undetermined,
    both_sides / nullif(both_sides + outside_only, 0) AS entering_share
FROM (
    SELECT *, contains(inout_flow, '내부') AS inside, contains(inout_flow, '외부') AS outside
    FROM stored_flows
)
GROUP BY start_date, user_type
