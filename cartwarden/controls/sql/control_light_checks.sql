-- The effect of a CAPTCHA after two failures in a row, and of a password on high discounts.
-- uses: clean_payments, fact_orders_enriched
WITH challenged AS (
    SELECT order_id
    FROM clean_payments
    WHERE order_id IS NOT NULL
    WINDOW arrival AS (PARTITION BY order_id ORDER BY row_no)
    QUALIFY lag(payment_status, 1) OVER arrival = 'failed' AND lag(payment_status, 2) OVER arrival = 'failed'
)
SELECT
    control,
    count(*) FILTER (touched) AS orders_affected,
    CAST(coalesce(sum(net_amount) FILTER (touched), 0) AS DECIMAL(28, 2)) AS amount_affected,
    CAST(coalesce(sum(loss_amount) FILTER (touched), 0) AS DECIMAL(28, 2)) AS loss_covered,
    count(*) FILTER (touched AND loss_flag = 0) AS no_loss_orders
FROM (
    SELECT *, order_id IN (FROM challenged) AS payment_captcha, high_discount_flag = 1 AS discount_otp
    FROM fact_orders_enriched
) UNPIVOT (touched FOR control IN (payment_captcha, discount_otp))
GROUP BY control
