SELECT client_mac, user_id, seen_at
FROM device_owners
