-- The access point lines. Lines of different runs are analysed independently of each other.
SELECT 0 AS run, seq, ingest_ns, line
FROM syslog_lines
WHERE job = 'syslog_raw'
