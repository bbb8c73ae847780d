-- Coupons by refunded orders.
-- uses: fact_orders_enriched
SELECT
    coupon_id,
    count(*) AS orders,
    count(*) FILTER (refund_flag = 1) AS refunds,
    avg(refund_flag) AS refund_rate,
    count(*) FILTER (risk_band = 'High') AS flagged_orders,
    CAST(sum(discount_amount) AS DECIMAL(28, 2)) AS discount_total,
    CAST(sum(loss_amount) AS DECIMAL(28, 2)) AS loss_amount,
    CAST(row_number() OVER (ORDER BY sum(refund_flag) DESC, coupon_id) AS INTEGER) AS refund_rank
FROM fact_orders_enriched
WHERE coupon_id <> 'NO_COUPON'
GROUP BY coupon_id
