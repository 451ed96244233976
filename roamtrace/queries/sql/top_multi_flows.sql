SELECT
    (row_number() OVER (ORDER BY count(*) DESC, min(flow), codes))::INTEGER AS rank,
    array_to_string(labels, ' → ') AS path,
    count(*) AS n,
    count(*) || '회' AS n_label
FROM labelled_flows
WHERE len(codes) >= 2
GROUP BY codes, labels
QUALIFY rank <= 5
