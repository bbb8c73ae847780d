-- The ten risk signals of each order.
-- uses: orders_joined, order_features
SELECT
    order_id,
    if(coupon_discount_pct >= CAST(0.3 AS DOUBLE), 1, 0) AS high_discount_flag,
    if(account_age_days <= 7, 1, 0) AS new_user_flag,
    if(payment_method = 'cod', 1, 0) AS cod_flag,
    if(order_hour = 23 OR order_hour <= 5, 1, 0) AS late_night_order_flag,
    if(total_qty > round(quantile_cont(total_qty, 0.95) OVER (), 6), 1, 0) AS qty_outlier_flag,
    if(coupon_variety > 3, 1, 0) AS multi_coupon_user_flag,
    if(payment_fail_count_before_success > 2, 1, 0) AS payment_failure_flag,
    if(device_reuse_count > 3, 1, 0) AS device_reuse_flag,
    if(abs(order_value_zscore_by_category) > 2, 1, 0) AS value_anomaly_flag,
    if(pincode_reuse_count > 5, 1, 0) AS pincode_reuse_flag
FROM orders_joined
JOIN order_features USING (order_id)
