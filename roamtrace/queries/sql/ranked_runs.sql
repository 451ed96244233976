-- All runs of two and of three consecutive codes, ranked within their length.
WITH starts AS (
    SELECT *, unnest(range(1, len(codes) - length + 2)) AS step
    FROM (SELECT flow, codes, labels, unnest([2, 3]) AS length FROM labelled_flows)
), runs AS (
    SELECT
        flow, step, length,
        codes[step:step + length - 1] AS run,
        array_to_string(labels[step:step + length - 1], ' → ') AS path
    FROM starts
)
SELECT
    length,
    (row_number() OVER (
        PARTITION BY length ORDER BY count(*) DESC, min((flow, step)), run
    ))::INTEGER AS rank,
    path,
    count(*) AS n
FROM runs
GROUP BY length, run, path
