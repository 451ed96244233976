SELECT
    this.*,
    coalesce(sum(earlier.passes), 0) / 4 AS baseline,
    (this.passes - baseline) / sqrt(baseline + 1) AS score
FROM hourly_passes AS this
LEFT JOIN hourly_passes AS earlier
    ON earlier.zone = this.zone
    AND date_diff('hour', earlier.hour_start, this.hour_start) IN (168, 336, 504, 672)
WHERE this.hour_start::DATE >= (SELECT min(start_time)::DATE + 28 FROM stored_flows)
GROUP BY this.zone, this.hour_start, this.passes
HAVING score >= 3
