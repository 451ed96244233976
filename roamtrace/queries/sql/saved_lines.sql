SELECT 0 AS run, row_number() OVER (ORDER BY ingest_ns, line) AS seq, ingest_ns, line
FROM log_page_entries
WHERE job = 'syslog_raw' AND ingest_ns IS NOT NULL AND line IS NOT NULL
GROUP BY ingest_ns, host, line
