WITH judged AS (
    SELECT
        *,
        seconds < 30 AND stay_no > 1 AND stay_no < max(stay_no) OVER (PARTITION BY flow) AS brief
    FROM zone_stays
), remaining AS (
    SELECT *
    FROM judged
    WHERE NOT brief
    QUALIFY zone IS DISTINCT FROM lag(zone) OVER (PARTITION BY flow ORDER BY stay_no)
)
SELECT
    flow,
    zone_flow,
    (SELECT string_agg(zone, ' → ' ORDER BY stay_no) FROM remaining WHERE flow = f.flow)
        AS clean_flow,
    (SELECT count(*) FROM judged WHERE flow = f.flow AND brief) AS removed_stays
FROM flow_summary AS f
