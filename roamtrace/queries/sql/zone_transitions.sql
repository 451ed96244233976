SELECT
    zone AS from_zone,
    codes[step + 1] AS to_zone,
    count(*) AS moves,
    count(DISTINCT user_id) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY from_zone) AS probability
FROM passes
WHERE step < len(codes)
GROUP BY from_zone, to_zone
