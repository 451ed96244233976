WITH per_date AS (
    SELECT user_id, count(DISTINCT client_mac) AS n
    FROM person_events
    GROUP BY user_id, local_time::DATE
), one_day AS (
    SELECT user_id
    FROM person_events
    WHERE client_mac IS NOT NULL
    GROUP BY user_id, client_mac
    HAVING count(DISTINCT local_time::DATE) = 1
)
SELECT
    user_id,
    count(DISTINCT client_mac) AS addresses,
    (SELECT max(n) FROM per_date WHERE user_id = e.user_id) AS max_daily_addresses,
    (SELECT count(*) FROM one_day WHERE user_id = e.user_id) AS one_day_addresses,
    count(*) FILTER (named_by = 'identity') AS by_identity,
    count(*) FILTER (named_by = 'device') AS by_device,
    count(*) FILTER (named_by = 'address') AS by_address
FROM person_events AS e
GROUP BY user_id
