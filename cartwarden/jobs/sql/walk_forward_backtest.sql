-- Each timed order scored and banded by the weeks before its own.
-- uses: orders_joined, order_risk_signals, point_in_time_reuse, rescore_saved_fact
WITH flagged AS (
    SELECT
        order_id,
        week_start,
        if(total_qty > round(quantile_cont(total_qty, 0.95) OVER past, 6), 1, 0) AS qty_outlier_flag,
        if(top_category IS NOT NULL AND count(DISTINCT net_amount) OVER category >= 2
           AND abs((net_amount::DOUBLE - avg(net_amount) OVER category) / stddev_samp(net_amount) OVER category) > 2,
           1, 0) AS value_anomaly_flag,
        loss_flag,
        loss_amount
    FROM orders_joined
    WHERE order_ts IS NOT NULL
    WINDOW past AS (ORDER BY week_start GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        category AS (PARTITION BY top_category ORDER BY week_start GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
scored AS (
    SELECT
        f.*,
        20 * payment_failure_flag
            + 15 * (if(device_users_so_far > 3, 1, 0) + high_discount_flag + f.value_anomaly_flag)
            + 10 * (new_user_flag + cod_flag)
            + 5 * (f.qty_outlier_flag + late_night_order_flag)
            + 5 * (if(coupon_variety_so_far > 3, 1, 0) + if(pincode_users_so_far > 5, 1, 0)) AS backtest_score
    FROM flagged AS f JOIN order_risk_signals USING (order_id) JOIN point_in_time_reuse USING (order_id)
)
SELECT
    order_id,
    week_start,
    qty_outlier_flag,
    value_anomaly_flag,
    backtest_score,
    CASE
        WHEN count(*) OVER past = 0 THEN 'Unrated'
        WHEN backtest_score >= round(quantile_cont(backtest_score, 0.9) OVER past, 6) THEN 'High'
        WHEN backtest_score >= round(quantile_cont(backtest_score, 0.7) OVER past, 6) THEN 'Medium'
        ELSE 'Low'
    END AS backtest_band,
    risk_band AS hindsight_band,
    loss_flag,
    loss_amount
FROM scored JOIN rescore_saved_fact USING (order_id)
WINDOW past AS (ORDER BY week_start GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
