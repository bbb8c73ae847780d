-- Account and device activity in the 24 hours up to each order.
-- uses: orders_joined
SELECT
    order_id,
    CASE WHEN user_id IS NOT NULL THEN count(*) OVER user_day END AS user_orders_24h,
    CASE WHEN user_id IS NOT NULL THEN CAST(coalesce(sum(net_amount) OVER user_day, 0) AS DECIMAL(28, 2)) END
        AS user_net_24h,
    CASE WHEN device_id IS NOT NULL THEN count(*) OVER device_day END AS device_orders_24h,
    CASE WHEN user_id IS NOT NULL THEN date_diff('second', max(order_ts) OVER user_past, order_ts) END
        AS seconds_since_previous
FROM orders_joined
WHERE order_ts IS NOT NULL
WINDOW
    user_day AS (PARTITION BY user_id ORDER BY order_ts RANGE INTERVAL 24 HOURS PRECEDING),
    device_day AS (PARTITION BY device_id ORDER BY order_ts RANGE INTERVAL 24 HOURS PRECEDING),
    user_past AS (
        PARTITION BY user_id ORDER BY order_ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING
    )
