WITH RECURSIVE links AS MATERIALIZED (
    SELECT *
    FROM (
        SELECT account, client_mac FROM classified_lines
        UNION
        SELECT user_id, client_mac FROM device_registry
    )
    WHERE client_mac IS NOT NULL AND account NOT IN ('anonymous', '')
), reached (account, origin) AS (
    SELECT account, account FROM links
    UNION
    SELECT far.account, origin
    FROM reached
    JOIN links AS near USING (account)
    JOIN links AS far USING (client_mac)
    WHERE origin < far.account
), members AS (
    SELECT 'account' AS kind, account AS node, min(origin) AS cluster_id
    FROM reached
    GROUP BY account
    UNION ALL
    SELECT 'device', client_mac, min(origin)
    FROM reached
    JOIN links USING (account)
    GROUP BY client_mac
)
SELECT
    *,
    count(*) FILTER (kind = 'account') OVER (PARTITION BY cluster_id) AS accounts,
    count(*) FILTER (kind = 'device') OVER (PARTITION BY cluster_id) AS devices
FROM members
