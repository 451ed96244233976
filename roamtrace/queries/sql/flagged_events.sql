SELECT
    *,
    lag(seq) OVER w IS NOT NULL AND lead(seq) OVER w IS NOT NULL AS enclosed,
    enclosed AND lag(ap_name) OVER w = lead(ap_name) OVER w AND lag(ap_name) OVER w <> ap_name
        AS ap_spike,
    enclosed AND lag(band) OVER w = lead(band) OVER w AND lag(band) OVER w <> band AS band_spike,
    enclosed
        AND lag(client_mac) OVER w IS NOT DISTINCT FROM lead(client_mac) OVER w
        AND lag(client_mac) OVER w IS DISTINCT FROM client_mac AS device_switch,
    (ap_spike OR band_spike) AND NOT device_switch AS removed
FROM attached_events
WINDOW w AS (PARTITION BY run, flow ORDER BY local_time, seq)
