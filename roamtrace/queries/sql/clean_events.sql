SELECT e.*, CASE WHEN "inout" = '외부' THEN outside_zone ELSE inside_zone END AS zone
FROM flagged_events AS e
JOIN access_points USING (ap_name)
WHERE NOT removed
