-- Orders whose stated net amount is not gross less discount.
-- uses: clean_orders
SELECT
    order_id,
    stated_net,
    net_amount AS computed_net,
    TRY_CAST(CAST(stated_net AS DECIMAL(28, 2)) - net_amount AS DECIMAL(18, 2)) AS gap,
    CAST(stated_net AS DOUBLE) / nullif(CAST(net_amount AS DOUBLE), 0) AS ratio
FROM clean_orders
JOIN (SELECT order_id, first(net_amount ORDER BY row_no) AS stated_net FROM shop_orders GROUP BY order_id)
    USING (order_id)
WHERE stated_net <> net_amount
