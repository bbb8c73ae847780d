-- Activity and abuse rates of every account.
-- uses: clean_sessions, orders_joined
SELECT
    user_id,
    coalesce(sessions, 0) AS sessions,
    coalesce(devices, 0) AS devices,
    coalesce(orders, 0) AS orders,
    CAST(coalesce(loss_amount, 0) AS DECIMAL(28, 2)) AS loss_amount,
    coupon_order_rate,
    failures_per_order,
    rto_rate,
    refund_rate
FROM (SELECT DISTINCT user_id FROM shop_users)
LEFT JOIN (SELECT user_id, count(*) AS sessions, count(DISTINCT device_id) AS devices FROM clean_sessions GROUP BY ALL)
    USING (user_id)
LEFT JOIN (
    SELECT
        user_id,
        count(*) AS orders,
        sum(loss_amount) AS loss_amount,
        avg(if(coupon_id <> 'NO_COUPON', 1, 0)) AS coupon_order_rate,
        avg(payment_fail_count_before_success) AS failures_per_order,
        avg(rto_flag) AS rto_rate,
        avg(refund_flag) AS refund_rate
    FROM orders_joined
    GROUP BY user_id
) USING (user_id)
