-- The core, by dropping the links of single-link accounts and devices until none is left to drop.
-- uses: account_devices
WITH RECURSIVE peeled AS (
    SELECT 0 AS step, user_id, device_id, true AS stays, false AS settled FROM account_devices
    UNION ALL
    SELECT step + 1, user_id, device_id, still_stays, bool_and(still_stays) OVER ()
    FROM (
        SELECT
            *,
            least(count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY device_id)) >= 2 AS still_stays
        FROM peeled
        WHERE stays AND NOT settled
    )
)
SELECT
    user_id,
    count(*) AS core_devices,
    (SELECT count(*) FROM account_devices AS a WHERE a.user_id = p.user_id) AS all_devices
FROM peeled AS p
WHERE settled
GROUP BY user_id
