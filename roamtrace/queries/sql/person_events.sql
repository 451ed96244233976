SELECT *
FROM (
    SELECT
        e.*,
        CASE
            WHEN e.identity <> 'anonymous' AND e.account IS NOT NULL THEN 'identity'
            WHEN o.user_id IS NOT NULL THEN 'device'
            ELSE 'address'
        END AS named_by,
        CASE named_by
            WHEN 'identity' THEN e.account WHEN 'device' THEN o.user_id ELSE e.client_mac
        END AS user_id
    FROM classified_lines AS e
    LEFT JOIN device_owners AS o ON e.run = o.run AND e.client_mac IS NOT DISTINCT FROM o.client_mac
    WHERE usable
)
WHERE user_id IS NOT NULL
