-- Devices, sessions and orders at each number of accounts per device.
-- uses: orders_joined, device_reuse
SELECT
    device_reuse_count,
    count(*) AS devices,
    CAST(sum(session_count) AS BIGINT) AS sessions,
    (SELECT count(*) FROM orders_joined AS o WHERE o.device_reuse_count = d.device_reuse_count) AS orders
FROM device_reuse AS d
GROUP BY device_reuse_count
