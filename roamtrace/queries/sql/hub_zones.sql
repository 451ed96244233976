SELECT
    (row_number() OVER (ORDER BY count(*) DESC, min((flow, step)), zone))::INTEGER AS rank,
    zone,
    label,
    count(*) AS n
FROM labelled_passes
WHERE step > 1 AND step < len(codes)
GROUP BY zone, label
QUALIFY rank <= 3
