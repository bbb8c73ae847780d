-- The distinct accounts and devices seen together.
-- uses: clean_sessions
SELECT DISTINCT user_id, device_id FROM clean_sessions WHERE user_id IS NOT NULL AND device_id IS NOT NULL
