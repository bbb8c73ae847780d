-- Every order with a 0 or 1 for each control.
-- uses: control_coupon_cap, control_payment_block, fact_orders_enriched
SELECT
    *,
    if(risk_band = 'High', 1, 0) AS hold_high_risk,
    if(cod_flag = 1 AND net_amount > 2000, 1, 0) AS cod_otp,
    if(order_id IN (SELECT order_id FROM control_coupon_cap), 1, 0) AS coupon_cap,
    if(order_id IN (SELECT order_id FROM control_payment_block), 1, 0) AS payment_block,
    device_reuse_flag AS device_verification
FROM fact_orders_enriched
