SELECT
    week_start,
    count(*) AS n,
    count(*) - count(DISTINCT flow) AS extra_rows,
    count(*) FILTER (micros <= 0) AS not_positive,
    count(*) FILTER (
        micros > 0 AND duration IS DISTINCT FROM strftime(make_timestamp(micros), '%H:%M:%S')
    ) AS wrong_duration,
    count(*) FILTER (zone_flow IS NULL) AS missing_path,
    count(*) FILTER (row_no IN (SELECT row_no FROM passes ANTI JOIN zones USING (zone)))
        AS unknown_zone,
    count(*) FILTER (row_no IN (SELECT row_no FROM passes WHERE codes[step + 1] = zone))
        AS repeated_zone
FROM split_flows
GROUP BY week_start
