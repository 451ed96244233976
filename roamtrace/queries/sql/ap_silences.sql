WITH heard AS (
    SELECT ap_name, local_time
    FROM parse_log_lines
    WHERE ap_name IS NOT NULL AND local_time IS NOT NULL
), gaps AS (
    SELECT
        ap_name,
        lag(local_time) OVER (PARTITION BY ap_name ORDER BY local_time) AS silent_from,
        local_time AS silent_until,
        (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS seconds
    FROM heard
    QUALIFY seconds > 3600
)
SELECT g.*, count(h.ap_name) AS other_lines
FROM gaps AS g
LEFT JOIN heard AS h ON h.local_time > g.silent_from AND h.local_time < g.silent_until
GROUP BY ALL
