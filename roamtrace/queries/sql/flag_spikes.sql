SELECT seq, flow, ap_spike, band_spike, device_switch, removed
FROM flagged_events
