WITH grid AS (
    SELECT zone, unnest((SELECT list(DISTINCT week_start) FROM stored_flows)) AS week_start
    FROM zones
), counted AS (
    SELECT zone, week_start, count(step) AS passes, count(DISTINCT user_id) AS users
    FROM grid
    LEFT JOIN passes USING (zone, week_start)
    GROUP BY zone, week_start
)
SELECT
    this.*,
    earlier.passes AS previous_passes,
    (this.passes - earlier.passes) / nullif(earlier.passes, 0) AS growth
FROM counted AS this
LEFT JOIN counted AS earlier
    ON earlier.zone = this.zone AND earlier.week_start = this.week_start - 7
