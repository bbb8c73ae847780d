-- Every order against every pattern, with whether it matches.
-- uses: order_risk_signals, clean_orders
FROM (
    SELECT
        order_id,
        net_amount,
        shipping_city_tier,
        high_discount_flag = 1 AND new_user_flag = 1 AS "High discount + new users",
        payment_failure_flag = 1 AS "Multiple payment failures",
        cod_flag = 1 AS "COD orders",
        device_reuse_flag = 1 AS "Device reuse cluster"
    FROM order_risk_signals
    JOIN clean_orders USING (order_id)
) UNPIVOT (is_match FOR pattern IN (COLUMNS(* EXCLUDE (order_id, net_amount, shipping_city_tier))))
