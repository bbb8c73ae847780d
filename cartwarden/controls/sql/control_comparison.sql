-- The five controls, alone and together.
-- uses: control_touches
SELECT
    control,
    count(*) FILTER (touched = 1) AS orders_affected,
    CAST(coalesce(sum(net_amount) FILTER (touched = 1), 0) AS DECIMAL(28, 2)) AS amount_affected,
    CAST(coalesce(sum(loss_amount) FILTER (touched = 1), 0) AS DECIMAL(28, 2)) AS loss_covered,
    count(*) FILTER (touched = 1 AND loss_flag = 0) AS no_loss_orders,
    count(*) FILTER (touched = 1 AND touches = 1) AS sole_orders
FROM (
    SELECT
        *,
        hold_high_risk + cod_otp + coupon_cap + payment_block + device_verification AS touches,
        sign(touches) AS "any"
    FROM control_touches
) UNPIVOT (touched FOR control IN (hold_high_risk, cod_otp, coupon_cap, payment_block, device_verification, "any"))
GROUP BY control
