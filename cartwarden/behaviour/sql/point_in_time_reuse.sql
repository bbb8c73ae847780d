-- The reuse features as they stood at each order's time.
-- uses: clean_sessions, orders_joined
WITH device_growth AS (
    SELECT DISTINCT device_id, first_ts, count(*) OVER (PARTITION BY device_id ORDER BY first_ts) AS users
    FROM (
        SELECT device_id, user_id, min(session_ts) AS first_ts
        FROM clean_sessions
        WHERE user_id IS NOT NULL AND session_ts IS NOT NULL
        GROUP BY ALL
    )
)
SELECT
    order_id,
    CASE WHEN o.device_id IS NOT NULL THEN coalesce(users, 0) END AS device_users_so_far,
    CASE WHEN shipping_pincode IS NOT NULL
        THEN count(DISTINCT user_id) OVER (PARTITION BY shipping_pincode ORDER BY order_ts) END AS pincode_users_so_far,
    CASE WHEN user_id IS NOT NULL
        THEN count(DISTINCT coupon_id) OVER (PARTITION BY user_id ORDER BY order_ts) END AS coupon_variety_so_far
FROM orders_joined AS o
ASOF LEFT JOIN device_growth AS g ON g.device_id = o.device_id AND g.first_ts <= o.order_ts
WHERE order_ts IS NOT NULL
