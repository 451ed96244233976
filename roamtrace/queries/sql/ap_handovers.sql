SELECT
    from_ap,
    ap_name AS to_ap,
    count(*) AS handovers,
    count(DISTINCT client_mac) AS devices,
    count(*) FILTER (next_ap = from_ap AND left_at <= local_time + INTERVAL 30 SECOND) AS returns
FROM (
    SELECT
        *,
        lag(ap_name) OVER w AS from_ap,
        lag(local_time) OVER w AS seen_before,
        lead(ap_name) OVER w AS next_ap,
        lead(local_time) OVER w AS left_at
    FROM classified_lines
    WHERE usable AND event_type = 'association' AND client_mac IS NOT NULL
    WINDOW w AS (PARTITION BY client_mac ORDER BY local_time, seq)
)
WHERE from_ap <> ap_name AND local_time <= seen_before + INTERVAL 600 SECOND
GROUP BY from_ap, to_ap
