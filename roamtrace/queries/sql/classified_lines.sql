SELECT
    p.*,
    CASE
        WHEN ap_name IS NULL OR band IS NULL OR rssi IS NULL THEN NULL
        WHEN rssi <= threshold THEN '외부'
        ELSE '내부'
    END AS "inout",
    CASE WHEN vap = '0' THEN '외부인' ELSE '내부인' END AS user_type,
    nullif(split_part(identity, '@', 1), (SELECT ignored_account FROM site_rules)) AS account,
    local_time IS NOT NULL AND ap_name IS NOT NULL AND band IS NOT NULL AND rssi >= 10 AS usable
FROM parsed_lines AS p
LEFT JOIN outside_thresholds USING (ap_name, band)
