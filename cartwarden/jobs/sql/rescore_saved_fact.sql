-- Second-model score, band, action and explanation of each order.
-- uses: order_risk_signals
SELECT
    order_id,
    risk_score,
    CASE
        WHEN risk_score >= round(quantile_cont(risk_score, 0.9) OVER (), 6) THEN 'High'
        WHEN risk_score >= round(quantile_cont(risk_score, 0.7) OVER (), 6) THEN 'Medium'
        ELSE 'Low'
    END AS risk_band,
    CASE risk_band WHEN 'High' THEN 'Hold for manual review' WHEN 'Medium' THEN 'Call verification'
        ELSE 'Auto process' END AS recommended_action,
    coalesce(array_to_string(string_split(labels, '|')[1:3], ', '), '') AS top_3_drivers
FROM (
    SELECT
        order_id,
        20 * payment_failure_flag
            + 15 * (device_reuse_flag + high_discount_flag + value_anomaly_flag)
            + 10 * (new_user_flag + cod_flag)
            + 5 * (qty_outlier_flag + late_night_order_flag + multi_coupon_user_flag + pincode_reuse_flag)
            AS risk_score,
        concat_ws(
            '|',
            if(payment_failure_flag = 1, 'Multiple payment failures', NULL),
            if(device_reuse_flag = 1, 'Device reuse', NULL),
            if(high_discount_flag = 1, 'High discount', NULL),
            if(value_anomaly_flag = 1, 'Order value anomaly', NULL),
            if(new_user_flag = 1, 'New user', NULL),
            if(cod_flag = 1, 'COD', NULL)
        ) AS labels
    FROM order_risk_signals
)
