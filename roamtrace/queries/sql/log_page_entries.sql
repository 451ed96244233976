WITH readable AS MATERIALIZED (
    SELECT * FROM log_pages WHERE json_valid(body)
), streams AS (
    SELECT page_id, unnest(json_extract(body, '$.data.result[*]')) AS stream FROM readable
), entries AS (
    SELECT
        page_id,
        stream ->> '$.stream.job' AS job,
        stream ->> '$.stream.host' AS host,
        unnest(json_extract(stream, '$.values[*]')) AS entry
    FROM streams
)
SELECT
    page_id, job, host,
    try_cast(regexp_extract(entry ->> 0, '^\d+$') AS BIGINT) AS ingest_ns,
    entry ->> 1 AS line
FROM entries
