WITH logged AS (
    SELECT date_trunc('week', local_time)::DATE AS week_start, ap_name, band, list(rssi) AS heard
    FROM person_events
    GROUP BY ALL
), labelled AS (
    SELECT ap_name, band, list(rssi) AS known
    FROM judged_samples
    WHERE status = 'valid' AND rssi >= 10
    GROUP BY ALL
)
SELECT
    week_start, ap_name, band,
    len(heard) AS event_count,
    coalesce(len(known), 0) AS samples,
    len([x FOR x IN heard IF known IS NULL OR x < list_min(known) OR x > list_max(known)])
        AS uncovered_events,
    list_median(heard) - list_median(known) AS median_shift,
    list_max([
        abs(len([x FOR x IN heard IF x <= v]) / len(heard)
            - len([x FOR x IN known IF x <= v]) / len(known))
        FOR v IN list_distinct(list_concat(heard, known))
    ]) AS distance
FROM logged
LEFT JOIN labelled USING (ap_name, band)
