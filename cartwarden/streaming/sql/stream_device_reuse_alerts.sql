-- Devices sighted with more than three accounts.
-- uses: typed_session_rows
SELECT device_id, count(*) AS users, list(first_ts ORDER BY first_ts)[4] AS alert_ts, max(last_ts) AS last_seen_ts
FROM (
    SELECT device_id, user_id, min(session_ts) AS first_ts, max(session_ts) AS last_ts
    FROM typed_session_rows
    WHERE device_id IS NOT NULL AND user_id IS NOT NULL AND session_ts IS NOT NULL
    GROUP BY device_id, user_id
)
GROUP BY device_id
HAVING count(*) > 3
