SELECT
    *,
    total_seconds / nullif(sum(total_seconds) OVER (), 0) AS time_share,
    total_seconds < avg(total_seconds) OVER () / 2 AS underused
FROM (
    SELECT
        zone,
        label,
        count(flow) AS stays,
        count(DISTINCT user_id) AS users,
        coalesce(sum(seconds), 0) AS total_seconds,
        median(seconds) AS median_seconds
    FROM zones
    LEFT JOIN zone_stays USING (zone)
    GROUP BY zone, label
)
