-- Each account's earlier orders and refund requests at the time of each order.
-- uses: clean_orders
WITH placed AS (
    SELECT *, (SELECT min(refund_ts) FROM shop_refunds AS r WHERE r.order_id = o.order_id) AS refund_ts
    FROM clean_orders AS o
    WHERE user_id IS NOT NULL AND order_ts IS NOT NULL
)
SELECT
    o.order_id,
    count(earlier.order_id) AS earlier_orders,
    count(*) FILTER (earlier.refund_ts < o.order_ts) AS earlier_refunds,
    earlier_refunds / nullif(earlier_orders, 0) AS earlier_refund_rate
FROM placed AS o
LEFT JOIN placed AS earlier ON earlier.user_id = o.user_id AND earlier.order_ts < o.order_ts
GROUP BY o.order_id
