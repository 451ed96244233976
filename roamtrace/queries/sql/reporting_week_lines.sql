SELECT 0 AS run, seq, ingest_ns, line
FROM log_range_scan
