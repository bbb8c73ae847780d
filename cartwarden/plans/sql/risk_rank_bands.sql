-- First-model score, rank and band of each order.
-- uses: order_risk_signals, clean_orders
SELECT
    order_id,
    risk_score,
    risk_rank,
    CASE WHEN risk_rank >= 0.8 * orders THEN 'High' WHEN risk_rank >= 0.5 * orders THEN 'Medium' ELSE 'Low' END
        AS risk_band
FROM (
    SELECT
        order_id,
        20 * payment_failure_flag
            + 15 * (high_discount_flag + device_reuse_flag + value_anomaly_flag)
            + 10 * (new_user_flag + cod_flag + qty_outlier_flag + multi_coupon_user_flag)
            + 5 * late_night_order_flag AS risk_score,
        row_number() OVER (ORDER BY risk_score, order_ts NULLS LAST, order_id) AS risk_rank,
        count(*) OVER () AS orders
    FROM order_risk_signals
    JOIN clean_orders USING (order_id)
)
