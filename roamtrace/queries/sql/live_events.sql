SELECT *
FROM (
    SELECT
        e.*,
        coalesce(CASE WHEN identity <> 'anonymous' THEN account END, r.user_id, client_mac)
            AS user_id,
        abs(epoch_us(store_time) - epoch_us(local_time)) <= 600000000 AS on_time
    FROM classified_lines AS e
    LEFT JOIN device_registry AS r USING (client_mac)
    WHERE usable
)
WHERE user_id IS NOT NULL
