SELECT 'duration_distribution' AS section, bucket AS item, '' AS detail, n::DOUBLE AS value
FROM duration_distribution
UNION ALL SELECT 'zone_avg_duration', label, '', avg_seconds FROM zone_avg_duration
UNION ALL SELECT 'zone_hour_flow', label, start_hour::VARCHAR, n FROM zone_hour_flow
UNION ALL SELECT 'zone_peak_info', label, '최대 혼잡도', peak_count FROM zone_peak_info
UNION ALL SELECT 'zone_peak_info', label, '혼잡 발생 시간대', peak_hour FROM zone_peak_info
UNION ALL SELECT 'zone_first_visits', zone, '', first_visit_count FROM zone_first_visits
UNION ALL SELECT 'zone_last_visits', zone, '', last_visit_count FROM zone_last_visits
UNION ALL SELECT 'top_multi_flows', path, '', n FROM top_multi_flows
UNION ALL SELECT 'zone_appearance', label, '', n FROM zone_appearance
UNION ALL SELECT 'hub_zones', label, '', n FROM hub_zones
UNION ALL SELECT 'subflows_2', path, '', n FROM commonest_moves
UNION ALL SELECT 'subflows_3', path, '', n FROM commonest_triples
UNION ALL SELECT 'unique_users_by_date', start_date::VARCHAR, '', users FROM unique_users_by_date
UNION ALL SELECT 'avg_duration', '', '', avg_duration FROM flow_totals
UNION ALL SELECT 'max_duration', '', '', max_duration FROM flow_totals
UNION ALL SELECT 'flow_count', '', '', flow_count FROM flow_totals
