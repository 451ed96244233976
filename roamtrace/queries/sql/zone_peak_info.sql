SELECT zone, label, n AS peak_count, start_hour AS peak_hour
FROM zone_hour_flow
QUALIFY row_number() OVER (PARTITION BY zone ORDER BY n DESC, start_hour) = 1
