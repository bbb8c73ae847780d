-- The effect of verifying each device with more than three accounts.
-- uses: device_reuse, orders_joined
SELECT
    d.device_id,
    d.device_reuse_count,
    count(order_id) AS orders_affected,
    CAST(coalesce(sum(net_amount), 0) AS DECIMAL(28, 2)) AS amount_affected,
    CAST(coalesce(sum(loss_amount), 0) AS DECIMAL(28, 2)) AS loss_covered,
    count(*) FILTER (loss_flag = 0) AS no_loss_orders,
    count(DISTINCT user_id) AS users_affected,
    avg(1 - loss_flag) AS no_loss_share
FROM device_reuse AS d
LEFT JOIN orders_joined AS o ON o.device_id = d.device_id
WHERE d.device_reuse_count > 3
GROUP BY d.device_id, d.device_reuse_count
