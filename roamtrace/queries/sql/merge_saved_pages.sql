SELECT
    (make_timestamp(ingest_ns // 1000) + INTERVAL 9 HOUR)::DATE AS store_date,
    job,
    count(*) FILTER (NOT added) AS existing,
    count(*) FILTER (added) AS inserted
FROM (
    SELECT ingest_ns, job, false AS added FROM syslog_lines
    UNION ALL
    SELECT ingest_ns, job, true
    FROM (
        SELECT ingest_ns, job, host, line
        FROM log_page_entries
        WHERE ingest_ns IS NOT NULL AND job IS NOT NULL AND line IS NOT NULL
        EXCEPT
        SELECT ingest_ns, job, host, line FROM syslog_lines
    )
)
GROUP BY store_date, job
