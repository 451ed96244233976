SELECT
    a.entrance AS entry_group,
    b.entrance AS exit_group,
    count(*) AS flows,
    count(*) / sum(count(*)) OVER (PARTITION BY entry_group) AS share,
    avg(a.micros) / 1e6 AS avg_seconds
FROM labelled_passes AS a
JOIN labelled_passes AS b USING (row_no)
WHERE a.step = 1 AND b.step = len(b.codes)
GROUP BY entry_group, exit_group
