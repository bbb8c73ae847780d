-- Accounts and sessions on each device.
-- uses: clean_sessions
SELECT device_id, count(DISTINCT user_id) AS device_reuse_count, count(*) AS session_count
FROM clean_sessions
WHERE device_id IS NOT NULL
GROUP BY device_id
