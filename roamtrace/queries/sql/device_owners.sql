SELECT run, client_mac, account AS user_id, local_time AS seen_at
FROM classified_lines
WHERE account IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY run, client_mac ORDER BY local_time DESC NULLS LAST, seq
) = 1
