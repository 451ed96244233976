SELECT
    from_zone,
    to_zone,
    count(*) AS jumps,
    count(DISTINCT row_no) AS flows,
    count(*) FILTER (codes[step + 2] = from_zone) AS bounces
FROM (SELECT *, zone AS from_zone, codes[step + 1] AS to_zone FROM passes)
ANTI JOIN zone_links USING (from_zone, to_zone)
WHERE from_zone <> to_zone
GROUP BY from_zone, to_zone
