-- Sources on at least 0.5% of the session log. Their counts are exact, so plain grouping states them.
SELECT source_type, source_id, count(*) AS approx_rows
FROM (SELECT device_id AS device, user_id::VARCHAR AS "user" FROM shop_sessions)
    UNPIVOT (source_id FOR source_type IN (device, "user"))
GROUP BY ALL
HAVING 200 * count(*) >= (SELECT count(*) FROM shop_sessions)
