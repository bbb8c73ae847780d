-- Each order with its account, session, coupon, basket, payment and outcome.
-- uses: clean_orders, clean_sessions, device_reuse, order_item_rollup, order_payment_rollup, order_outcomes
SELECT
    o.*,
    u.user_created_ts,
    u.home_pincode,
    s.device_id,
    s.channel,
    d.device_reuse_count,
    c.* EXCLUDE (row_no, coupon_id),
    i.* EXCLUDE (order_id),
    coalesce(p.payment_fail_count_before_success, 0) AS payment_fail_count_before_success,
    p.payment_method,
    r.* EXCLUDE (order_id)
FROM clean_orders AS o
LEFT JOIN (FROM shop_users QUALIFY row_no = min(row_no) OVER (PARTITION BY user_id)) AS u ON u.user_id = o.user_id
LEFT JOIN clean_sessions AS s ON s.session_id = o.session_id
LEFT JOIN device_reuse AS d ON d.device_id = s.device_id
LEFT JOIN (FROM shop_coupons QUALIFY row_no = min(row_no) OVER (PARTITION BY coupon_id)) AS c
    ON c.coupon_id = o.coupon_id
LEFT JOIN order_item_rollup AS i ON i.order_id = o.order_id
LEFT JOIN order_payment_rollup AS p ON p.order_id = o.order_id
JOIN order_outcomes AS r ON r.order_id = o.order_id
