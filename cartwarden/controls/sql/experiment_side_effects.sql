-- Secondary guardrails of each trial arm.
-- uses: trial_members, fact_orders_enriched, clean_payments
SELECT
    experiment,
    arm,
    count(*) AS orders,
    avg(if(successes = 0 AND shipped_flag = 0, 1, 0)) AS cancellation_rate,
    avg(sign(successes)) FILTER (payment_fail_count_before_success <= 2) AS payment_success_rate,
    CAST(coalesce(sum(net_amount) FILTER (coupon_id <> 'NO_COUPON'), 0) AS DECIMAL(28, 2)) AS coupon_revenue,
    avg(new_user_flag) AS new_user_order_rate,
    avg(device_reuse_flag) FILTER (loss_flag = 0) AS device_false_positive_rate
FROM trial_members AS m
JOIN fact_orders_enriched AS o ON o.user_id = m.user_id AND order_ts::DATE BETWEEN m.start_date AND m.end_date
LEFT JOIN (SELECT order_id, count(*) FILTER (payment_status = 'success') AS successes FROM clean_payments GROUP BY ALL)
    USING (order_id)
GROUP BY experiment, arm
