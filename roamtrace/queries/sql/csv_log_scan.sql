-- Cuts each file into fields, each with the comma or line end that follows it.
WITH tokens AS (
    SELECT file_id, unnest(found) AS token, generate_subscripts(found, 1) AS n
    FROM (
        SELECT
            file_id,
            regexp_extract_all(
                regexp_replace(content, '^\x{FEFF}', '') || chr(10),
                '(?:"(?:[^"]|"")*"|[^,\n]*?)(?:,|\r?\n)'
            ) AS found
        FROM log_exports
    )
), numbered AS (
    SELECT
        file_id,
        n,
        regexp_replace(token, '(?:,|\r?\n)$', '') AS raw,
        count(*) FILTER (NOT ends_with(token, ',')) OVER (
            PARTITION BY file_id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS record_no
    FROM tokens
), cells AS (
    SELECT
        file_id,
        record_no,
        row_number() OVER (PARTITION BY file_id, record_no ORDER BY n) AS column_no,
        CASE WHEN starts_with(raw, '"') THEN replace(raw[2:-2], '""', '"') ELSE raw END AS line
    FROM numbered
), headers AS (
    SELECT file_id, min(column_no) AS column_no
    FROM cells
    WHERE record_no = 0 AND line = 'Line'
    GROUP BY file_id
)
SELECT file_id, line
FROM cells
JOIN headers USING (file_id, column_no)
WHERE record_no > 0 AND line <> ''
