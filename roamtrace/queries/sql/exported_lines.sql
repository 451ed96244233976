SELECT 0 AS run, row_number() OVER (ORDER BY line) AS seq, NULL::BIGINT AS ingest_ns, line
FROM csv_log_scan
