-- Totals for every mix of month, band, tier and payment method.
-- uses: fact_orders_enriched
SELECT
    CAST(grouping(month_name, band, tier, method) AS INTEGER) AS rolled_up,
    coalesce(month_name, 'all') AS order_month,
    coalesce(band, 'all') AS risk_band,
    coalesce(tier, 'all') AS shipping_city_tier,
    coalesce(method, 'all') AS payment_method,
    count(*) AS orders,
    count(DISTINCT user_id) AS users,
    CAST(coalesce(sum(net_amount), 0) AS DECIMAL(28, 2)) AS net_amount,
    CAST(sum(loss_amount) AS DECIMAL(28, 2)) AS loss_amount,
    count(*) FILTER (refund_flag = 1) AS refunds,
    count(*) FILTER (rto_flag = 1) AS rto_orders,
    avg(risk_score) AS avg_risk_score
FROM (
    SELECT
        *,
        coalesce(strftime(order_ts, '%Y-%m'), 'missing') AS month_name,
        risk_band AS band,
        shipping_city_tier AS tier,
        coalesce(payment_method, 'missing') AS method
    FROM fact_orders_enriched
)
GROUP BY CUBE (month_name, band, tier, method)
HAVING count(*) > 0
