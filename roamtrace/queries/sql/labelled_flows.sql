SELECT f.*, coalesce(labels, []) AS labels
FROM split_flows AS f
LEFT JOIN (SELECT row_no, list(label ORDER BY step) AS labels FROM labelled_passes GROUP BY row_no)
    USING (row_no)
