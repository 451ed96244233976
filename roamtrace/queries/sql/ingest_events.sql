SELECT
    store_time::DATE AS store_date,
    CASE
        WHEN coalesce(line, '') = '' THEN 'empty_line'
        WHEN local_time IS NULL THEN 'bad_time'
        WHEN ap_name IS NULL THEN 'no_ap'
        WHEN band IS NULL THEN 'no_band'
        WHEN rssi IS NULL THEN 'no_rssi'
        WHEN rssi < 10 THEN 'weak_signal'
        ELSE 'accepted'
    END AS outcome,
    count(*) AS n,
    count(identity) AS with_identity
FROM parsed_lines
GROUP BY store_date, outcome
