-- The effect of a one-time password on large COD orders, per tier.
-- uses: orders_joined
SELECT
    shipping_city_tier,
    count(*) FILTER (net_amount > 2000) AS orders_affected,
    CAST(coalesce(sum(net_amount) FILTER (net_amount > 2000), 0) AS DECIMAL(28, 2)) AS amount_affected,
    CAST(coalesce(sum(loss_amount) FILTER (net_amount > 2000), 0) AS DECIMAL(28, 2)) AS loss_covered,
    count(*) FILTER (net_amount > 2000 AND loss_flag = 0) AS no_loss_orders,
    count(*) FILTER (net_amount > 2000 AND rto_flag = 1) AS rto_covered,
    rto_covered / nullif(sum(rto_flag), 0) AS rto_share
FROM orders_joined
WHERE payment_method = 'cod'
GROUP BY shipping_city_tier
