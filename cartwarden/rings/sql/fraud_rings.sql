-- Rings of accounts, by passing the smallest id along shared pairs of device and pincode.
-- uses: orders_joined
WITH RECURSIVE places AS (
    SELECT DISTINCT user_id, device_id, shipping_pincode FROM orders_joined WHERE user_id IS NOT NULL
),
labels (user_id, ring_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM places
    UNION ALL
    SELECT known.user_id, min(offered)
    FROM (
        SELECT device_id, shipping_pincode, min(ring_id) AS offered
        FROM labels
        JOIN places USING (user_id)
        GROUP BY ALL
    )
    JOIN places USING (device_id, shipping_pincode)
    JOIN recurring.labels AS known USING (user_id)
    WHERE offered < known.ring_id
    GROUP BY known.user_id
)
SELECT
    ring_id,
    count(DISTINCT user_id) AS users,
    count(*) AS orders,
    count(*) FILTER (coupon_id <> 'NO_COUPON') AS coupon_orders,
    count(*) FILTER (loss_flag = 1) AS loss_orders,
    CAST(coalesce(sum(net_amount), 0) AS DECIMAL(28, 2)) AS net_amount,
    CAST(sum(loss_amount) AS DECIMAL(28, 2)) AS loss_amount
FROM labels
JOIN orders_joined USING (user_id)
GROUP BY ring_id
HAVING users >= 2
