SELECT
    *,
    make_timestamp(ingest_ns // 1000) + INTERVAL 9 HOUR AS store_time,
    try_cast(
        regexp_extract(
            line, '^(\d{4}-\d{2}-\d{2}T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6})\+00:00', 1
        ) AS TIMESTAMP
    ) + INTERVAL 9 HOUR AS local_time,
    nullif(regexp_extract(line, 'site_[\pL\pN_]+_(ap\d+)', 1), '') AS ap_name,
    nullif(regexp_extract(line, 'type=([\pL\pN_]+)', 1), '') AS event_type,
    nullif(regexp_extract(line, 'client_mac=''([\pL\pN_:]+)''', 1), '') AS client_mac,
    nullif(regexp_extract(line, 'identity=''([^'']+)''', 1), '') AS identity,
    try_cast(regexp_extract(line, 'band=''?(\d+)', 1) AS INTEGER) AS band,
    try_cast(regexp_extract(line, 'rssi=''?(\d+)', 1) AS DOUBLE) AS rssi,
    nullif(regexp_extract(line, 'vap=''?(\d+)', 1), '') AS vap
FROM site_lines
