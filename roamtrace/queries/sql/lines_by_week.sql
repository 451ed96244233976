SELECT
    date_trunc('week', make_timestamp(ingest_ns // 1000) + INTERVAL 9 HOUR)::DATE AS run,
    seq, ingest_ns, line
FROM syslog_lines
WHERE job = 'syslog_raw'
