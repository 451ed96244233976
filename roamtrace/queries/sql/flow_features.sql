SELECT
    flow,
    week_start,
    micros / 1e6 AS duration_seconds,
    hour(start_time)::INTEGER AS start_hour,
    start_time::DATE AS start_date,
    codes,
    labels
FROM labelled_flows
