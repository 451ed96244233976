WITH RECURSIVE dates AS (
    SELECT DISTINCT user_id, start_time::DATE AS start_date FROM stored_flows
), streaks (user_id, last_date, length) AS (
    SELECT user_id, start_date, 1::BIGINT FROM dates
    UNION ALL
    SELECT d.user_id, start_date, length + 1
    FROM streaks AS s
    JOIN dates AS d ON d.user_id = s.user_id AND start_date = last_date + 1
), favourites AS (
    SELECT user_id, zone
    FROM passes
    GROUP BY user_id, zone
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, zone) = 1
)
SELECT
    user_id,
    count(*) AS flows,
    count(DISTINCT start_time::DATE) AS active_days,
    (SELECT max(length) FROM streaks WHERE user_id = f.user_id) AS longest_streak,
    median(micros / 1e6) AS median_seconds,
    (SELECT zone FROM favourites WHERE user_id = f.user_id) AS favourite_zone
FROM split_flows AS f
GROUP BY user_id
