WITH tried AS (
    SELECT unnest([120, 300, 600, 1200, 1800]) AS gap_seconds
), marked AS (
    SELECT *, local_time > lag(local_time) OVER w + to_seconds(gap_seconds) AS opens
    FROM debounce_associations, tried
    WHERE kept
    WINDOW w AS (PARTITION BY gap_seconds, user_id ORDER BY local_time)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER w AS session_no
    FROM marked
    WINDOW w AS (PARTITION BY gap_seconds, user_id ORDER BY local_time)
), spans AS (
    SELECT
        gap_seconds,
        count(*) AS n,
        (epoch_us(max(local_time)) - epoch_us(min(local_time))) / 1e6 AS seconds
    FROM numbered
    GROUP BY gap_seconds, user_id, session_no
)
SELECT
    gap_seconds,
    count(n) AS sessions,
    count(*) FILTER (n = 1) AS single_sessions,
    avg(seconds) AS avg_span_seconds,
    max(seconds) AS max_span_seconds
FROM tried
LEFT JOIN spans USING (gap_seconds)
GROUP BY gap_seconds
