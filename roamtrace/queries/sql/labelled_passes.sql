SELECT p.*, coalesce(label, zone) AS label, coalesce(entrance_group, '기타') AS entrance
FROM passes AS p
LEFT JOIN zones USING (zone)
