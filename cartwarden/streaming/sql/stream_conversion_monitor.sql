-- Daily conversion within an hour of the visit.
-- uses: typed_session_rows, typed_order_rows
SELECT
    CAST(session_ts AS DATE) AS session_date,
    count(DISTINCT (s.session_id, session_ts)) AS visits,
    count(DISTINCT (s.session_id, session_ts)) FILTER (order_id IS NOT NULL) AS converted_visits,
    converted_visits / visits AS conversion_rate,
    count(DISTINCT order_id) AS orders
FROM typed_session_rows AS s
LEFT JOIN typed_order_rows AS o
    ON o.session_id = s.session_id AND order_ts BETWEEN session_ts AND session_ts + INTERVAL 1 HOUR
WHERE session_ts IS NOT NULL
GROUP BY session_date
