SELECT entrance AS zone, count(*) AS first_visit_count
FROM labelled_passes
WHERE step = 1
GROUP BY entrance
