-- Each account's orders per week, with the mean first-model score.
-- uses: orders_joined, order_features, risk_rank_bands
SELECT
    user_id,
    week_start,
    count(*) AS orders_count,
    CAST(coalesce(sum(net_amount), 0) AS DECIMAL(28, 2)) AS net_revenue,
    count(*) FILTER (refund_flag = 1) AS refunds_count,
    CAST(sum(refund_amount) AS DECIMAL(28, 2)) AS refund_amount,
    CAST(sum(discount_amount) AS DECIMAL(28, 2)) AS discount_total,
    count(*) FILTER (coupon_id <> 'NO_COUPON') AS coupon_orders_count,
    avg(coupon_discount_pct) AS avg_discount_pct,
    count(*) FILTER (payment_method = 'cod') AS cod_orders_count,
    CAST(sum(payment_fail_count_before_success) AS BIGINT) AS payment_failures_count,
    avg(risk_score) AS risk_score_avg,
    count(*) FILTER (rto_flag = 1) AS rto_count
FROM orders_joined
JOIN order_features USING (order_id)
JOIN risk_rank_bands USING (order_id)
WHERE user_id IS NOT NULL AND week_start IS NOT NULL
GROUP BY user_id, week_start
