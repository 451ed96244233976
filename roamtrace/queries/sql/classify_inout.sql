SELECT seq, ap_name, band, rssi, "inout"
FROM classified_lines
