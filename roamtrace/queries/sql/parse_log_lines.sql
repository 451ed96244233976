SELECT seq, local_time, ap_name, event_type, client_mac, identity, band, rssi, vap
FROM parsed_lines
