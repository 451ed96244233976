SELECT
    s.*,
    CASE
        WHEN zone IS NULL OR ap_name IS NULL OR band IS NULL OR rssi IS NULL OR isnan(rssi)
            THEN 'missing_field'
        WHEN label IS NULL THEN 'unknown_zone'
        WHEN rssi < 0 OR rssi > 100 THEN 'bad_rssi'
        ELSE 'valid'
    END AS status,
    CASE WHEN status <> 'valid' THEN NULL WHEN zone IN ('1', '6') THEN 'outside' ELSE 'inside' END
        AS area
FROM zone_samples AS s
LEFT JOIN zones USING (zone)
