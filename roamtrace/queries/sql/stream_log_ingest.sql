SELECT local_time::DATE AS event_date, outcome, count(*) AS n
FROM (
    SELECT
        local_time,
        CASE
            WHEN local_time IS NULL THEN 'no_time'
            WHEN store_time > local_time + INTERVAL 600 SECOND THEN 'late'
            WHEN store_time < local_time - INTERVAL 600 SECOND THEN 'early'
        END AS fault,
        row_number() OVER (PARTITION BY line, fault) AS copy_no,
        coalesce(fault, CASE WHEN copy_no = 1 THEN 'accepted' ELSE 'repeat' END) AS outcome
    FROM parsed_lines
)
GROUP BY event_date, outcome
