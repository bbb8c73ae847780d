-- Orders of abnormal value, per category.
-- uses: orders_joined, order_risk_signals
SELECT
    top_category,
    count(*) FILTER (value_anomaly_flag = 1) AS orders,
    CAST(sum(net_amount) FILTER (value_anomaly_flag = 1) AS DECIMAL(28, 2)) AS loss_proxy,
    if(sum(value_anomaly_flag * if(shipping_city_tier = 'Tier 1', 1, -1)) >= 0, 'Tier 1', 'Tier 2/3') AS main_segment,
    avg(net_amount) AS category_mean,
    stddev_samp(net_amount) AS category_stddev
FROM orders_joined
JOIN order_risk_signals USING (order_id)
GROUP BY top_category
HAVING orders > 0
