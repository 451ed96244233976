-- Tries every candidate on every reading of its access point and band.
WITH readings AS (
    SELECT ap_name, band, rssi, area = 'outside' AS outside, threshold
    FROM judged_samples
    LEFT JOIN outside_thresholds USING (ap_name, band)
    WHERE status = 'valid'
), candidates AS (
    SELECT DISTINCT ap_name, band, unnest([NULL, rssi]) AS best_threshold FROM readings
)
SELECT
    ap_name,
    band,
    count(*) AS samples,
    count(*) FILTER (outside) AS outside_samples,
    best_threshold,
    count(*) FILTER (outside <> coalesce(rssi <= best_threshold, false)) AS best_errors,
    count(*) FILTER (outside <> coalesce(rssi <= threshold, false)) AS rule_errors
FROM readings
JOIN candidates USING (ap_name, band)
GROUP BY ap_name, band, best_threshold
QUALIFY row_number() OVER (
    PARTITION BY ap_name, band ORDER BY best_errors, best_threshold NULLS FIRST
) = 1
