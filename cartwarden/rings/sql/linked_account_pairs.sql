-- Pairs of accounts with two or more devices in common, by forming all pairs on every device.
-- uses: account_devices
WITH links AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS devices FROM account_devices)
SELECT
    a.user_id AS user_a,
    b.user_id AS user_b,
    count(*) AS shared_devices,
    count(*) / (a.devices + b.devices - count(*)) AS overlap
FROM links AS a
JOIN links AS b ON a.device_id = b.device_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.devices, b.devices
HAVING count(*) >= 2
