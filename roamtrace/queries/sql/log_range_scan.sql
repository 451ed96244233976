SELECT seq, ingest_ns, host, line
FROM syslog_lines
WHERE job = 'syslog_raw'
    AND ingest_ns >= epoch_ns(TIMESTAMP '2024-03-11' - INTERVAL 9 HOUR)
    AND ingest_ns < epoch_ns(TIMESTAMP '2024-03-18' - INTERVAL 9 HOUR)
