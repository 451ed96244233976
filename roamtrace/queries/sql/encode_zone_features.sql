SELECT sample_id, [(known = ap_name)::DOUBLE FOR known IN vocabulary] || [band, rssi] AS features
FROM (
    SELECT *, list_sort(list(DISTINCT ap_name) OVER ()) AS vocabulary
    FROM judged_samples
    WHERE status = 'valid'
)
