SELECT
    *,
    row_number() OVER () AS row_no,
    epoch_us(end_time) - epoch_us(start_time) AS micros,
    [
        regexp_replace(piece, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')
        FOR piece IN coalesce(regexp_split_to_array(zone_flow, '→|->'), [])
    ] AS codes
FROM stored_flows
