SELECT entrance AS zone, count(*) AS last_visit_count
FROM labelled_passes
WHERE step = len(codes)
GROUP BY entrance
