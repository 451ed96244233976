WITH counted AS (
    SELECT zone, label, hour(start_time)::INTEGER AS start_hour, count(*) AS n
    FROM labelled_passes
    GROUP BY ALL
), grid AS (
    SELECT zone, label, unnest((SELECT list(DISTINCT start_hour) FROM counted)) AS start_hour
    FROM (SELECT DISTINCT zone, label FROM counted)
)
SELECT zone, label, start_hour, coalesce(n, 0) AS n
FROM grid
LEFT JOIN counted USING (zone, label, start_hour)
