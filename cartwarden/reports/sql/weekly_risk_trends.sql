-- Refunds, returns, discounts, failures and mean risk per week.
-- uses: fact_orders_enriched
SELECT
    week_start,
    count(*) AS orders,
    count(*) FILTER (refund_flag = 1) AS refunds,
    avg(refund_flag) AS refund_rate,
    sum(rto_flag) / nullif(sum(shipped_flag), 0) AS rto_rate,
    count(*) FILTER (high_discount_flag = 1) AS high_discount_orders,
    count(*) FILTER (coupon_id <> 'NO_COUPON') AS coupon_orders,
    CAST(sum(payment_fail_count_before_success) AS BIGINT) AS payment_failures,
    avg(risk_score) AS avg_risk_score
FROM fact_orders_enriched
WHERE week_start IS NOT NULL
GROUP BY week_start
