WITH offsets AS (
    SELECT
        ap_name,
        store_time,
        date_trunc('hour', store_time) AS hour_start,
        round((epoch_us(local_time) - epoch_us(store_time)) / 1e6) AS ahead,
        ahead >= max(ahead) OVER (PARTITION BY ap_name, hour_start) - 5 AS agrees
    FROM parsed_lines
    WHERE ap_name IS NOT NULL AND local_time IS NOT NULL
), hours AS (
    SELECT
        ap_name,
        hour_start,
        count(*) AS line_count,
        count(*) FILTER (agrees) AS lines_off,
        max(ahead) AS offset_seconds,
        min(store_time) FILTER (agrees) AS since,
        max(store_time) FILTER (agrees) AS until
    FROM offsets
    GROUP BY ALL
), proven_delays AS (
    SELECT ap_name, hour_start, ahead
    FROM offsets JOIN hours USING (ap_name, hour_start)
    WHERE ahead < offset_seconds - 60
    GROUP BY ALL
    HAVING bool_or(store_time < until) AND bool_or(store_time > since)
)
SELECT h.* EXCLUDE (since, until)
FROM hours AS h
ANTI JOIN proven_delays AS d
    ON d.ap_name = h.ap_name AND d.ahead = h.offset_seconds
    AND abs(epoch(d.hour_start - h.hour_start)) <= 86400
WHERE abs(offset_seconds) > 60 AND lines_off >= 3 AND lines_off > line_count / 2
    AND until - since > INTERVAL 60 SECOND
