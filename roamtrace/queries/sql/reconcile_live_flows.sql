SELECT
    user_id,
    start_time,
    CASE
        WHEN batch.end_time IS NULL THEN 'live_only'
        WHEN live.end_time IS NULL THEN 'batch_only'
        WHEN (live.end_time, live.user_type, live.zone_flow, live.inout_flow)
            IS NOT DISTINCT FROM (batch.end_time, batch.user_type, batch.zone_flow, batch.inout_flow)
            THEN 'same'
        ELSE 'changed'
    END AS status,
    live.end_time AS live_end,
    batch.end_time AS batch_end,
    CASE
        WHEN batch.end_time IS NULL THEN (
            SELECT count(*)
            FROM flow_summary AS other
            WHERE other.user_id = live.user_id
                AND other.start_time < live.end_time
                AND other.end_time > live.start_time
        )
        WHEN live.end_time IS NULL THEN (
            SELECT count(*)
            FROM stream_flows AS other
            WHERE other.user_id = batch.user_id
                AND other.start_time < batch.end_time
                AND other.end_time > batch.start_time
        )
    END AS overlapping_flows
FROM stream_flows AS live
FULL JOIN flow_summary AS batch USING (user_id, start_time)
