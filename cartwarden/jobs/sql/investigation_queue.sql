-- Every order with its first-model score, reasons, action and evidence.
-- uses: risk_rank_bands, orders_joined, order_features, order_risk_signals
SELECT
    order_id,
    risk_score,
    risk_band,
    coalesce(array_to_string(string_split(labels, '|')[1:3], ', '), '') AS top_3_risk_reasons,
    CASE risk_band WHEN 'High' THEN 'Hold for manual review' WHEN 'Medium' THEN 'Call verification'
        ELSE 'Auto process' END AS recommended_action,
    'discount_pct=' || regexp_replace(printf('%.2f', round_even(coupon_discount_pct * 100, 0) / 100), '0$', '')
        || '; payment_failures=' || payment_fail_count_before_success
        || '; device_reuse=' || coalesce(CAST(device_reuse_count AS VARCHAR), 'nan')
        || '; total_qty=' || coalesce(CAST(total_qty AS VARCHAR), 'nan') AS evidence_fields
FROM risk_rank_bands
JOIN orders_joined USING (order_id)
JOIN order_features USING (order_id)
JOIN (
    SELECT
        order_id,
        concat_ws(
            '|',
            if(high_discount_flag = 1, 'High discount usage', NULL),
            if(new_user_flag = 1, 'New user account', NULL),
            if(cod_flag = 1, 'Cash on delivery order', NULL),
            if(late_night_order_flag = 1, 'Late night order', NULL),
            if(qty_outlier_flag = 1, 'Unusual quantity', NULL),
            if(multi_coupon_user_flag = 1, 'Multiple coupon usage', NULL),
            if(payment_failure_flag = 1, 'Multiple payment failures', NULL),
            if(device_reuse_flag = 1, 'Device reused across users', NULL),
            if(value_anomaly_flag = 1, 'Order value anomaly', NULL)
        ) AS labels
    FROM order_risk_signals
) USING (order_id)
