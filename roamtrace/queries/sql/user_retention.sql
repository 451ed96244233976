WITH active AS (
    SELECT
        user_id,
        date_trunc('week', start_time)::DATE AS monday,
        min(monday) OVER (PARTITION BY user_id) AS cohort_week
    FROM stored_flows
), cohorts AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM active GROUP BY cohort_week
)
SELECT
    cohort_week,
    ((monday - cohort_week) // 7)::INTEGER AS weeks_later,
    count(DISTINCT user_id) AS users,
    cohort_size,
    users / cohort_size AS retention
FROM active
JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, weeks_later, cohort_size
