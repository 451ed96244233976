-- Walks through each burst of associations one row at a time, carrying the last kept time.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT
        run, seq, user_id, local_time,
        row_number() OVER in_order AS n,
        epoch_us(local_time) - epoch_us(lag(local_time) OVER in_order) AS pause
    FROM person_events
    WHERE event_type = 'association'
    WINDOW in_order AS (PARTITION BY run, user_id ORDER BY local_time, seq)
), walk AS (
    SELECT run, seq, user_id, local_time, n, true AS kept, local_time AS anchor
    FROM numbered
    WHERE pause IS NULL OR pause > 7500000
    UNION ALL
    SELECT
        b.run, b.seq, b.user_id, b.local_time, b.n,
        epoch_us(b.local_time) - epoch_us(a.anchor) > 7500000 AS due,
        CASE WHEN due THEN b.local_time ELSE a.anchor END
    FROM walk AS a
    JOIN numbered AS b ON b.run = a.run AND b.user_id = a.user_id AND b.n = a.n + 1
    WHERE b.pause <= 7500000
)
SELECT run, seq, user_id, local_time, kept
FROM walk
