SELECT
    ap_name,
    band,
    count(*) AS event_count,
    count(DISTINCT e.user_id) AS users,
    count(kept) AS associations,
    count(*) FILTER (NOT kept) AS debounced,
    count(*) FILTER (removed) AS spikes,
    median(rssi) AS median_rssi,
    (debounced + spikes) / event_count AS noise_share
FROM user_events AS e
LEFT JOIN debounce_associations USING (seq)
LEFT JOIN flag_spikes USING (seq)
GROUP BY ap_name, band
