-- Clusters of accounts, by passing the smallest id along shared devices until nothing changes.
-- uses: clean_sessions, account_devices
WITH RECURSIVE labels (user_id, cluster_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM clean_sessions WHERE user_id IS NOT NULL
    UNION ALL
    SELECT known.user_id, min(offered)
    FROM (SELECT device_id, min(cluster_id) AS offered FROM labels JOIN account_devices USING (user_id) GROUP BY ALL)
    JOIN account_devices USING (device_id)
    JOIN recurring.labels AS known USING (user_id)
    WHERE offered < known.cluster_id
    GROUP BY known.user_id
)
SELECT user_id, cluster_id, cluster_users, cluster_devices
FROM labels
JOIN (
    SELECT cluster_id, count(DISTINCT user_id) AS cluster_users, count(DISTINCT device_id) AS cluster_devices
    FROM labels
    LEFT JOIN account_devices USING (user_id)
    GROUP BY cluster_id
) USING (cluster_id)
