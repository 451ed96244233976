WITH examples AS (
    SELECT
        zone AS previous_zone,
        codes[step + 1] AS current_zone,
        codes[step + 2] AS next_zone,
        start_time < DATE '2024-02-26' AS trains
    FROM passes
    WHERE step + 2 <= len(codes)
), predictions AS (
    SELECT previous_zone, current_zone, next_zone AS predicted_zone
    FROM examples
    WHERE trains
    GROUP BY previous_zone, current_zone, next_zone
    QUALIFY row_number() OVER (
        PARTITION BY previous_zone, current_zone ORDER BY count(*) DESC, next_zone
    ) = 1
)
SELECT
    previous_zone,
    current_zone,
    predicted_zone,
    count(*) FILTER (trains AND next_zone = predicted_zone) / count(*) FILTER (trains)
        AS probability,
    count(*) FILTER (trains) AS train_n,
    count(*) FILTER (NOT trains) AS test_n,
    count(*) FILTER (NOT trains AND next_zone = predicted_zone) AS test_hits
FROM predictions
JOIN examples USING (previous_zone, current_zone)
GROUP BY previous_zone, current_zone, predicted_zone
