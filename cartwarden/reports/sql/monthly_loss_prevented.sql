-- Loss prevented per month, before and after review cost.
-- uses: fact_orders_enriched
SELECT
    CAST(date_trunc('month', order_ts) AS DATE) AS month_start,
    CAST(coalesce(sum(net_amount) FILTER (refund_flag = 1), 0) AS DECIMAL(28, 2)) AS refund_loss,
    CAST(coalesce(sum(net_amount) FILTER (risk_band = 'High'), 0) AS DECIMAL(28, 2)) AS high_risk_exposure,
    CAST(round(high_risk_exposure * 0.4, 2) AS DECIMAL(28, 2)) AS loss_prevented,
    count(*) FILTER (risk_band = 'High') AS manual_reviews,
    CAST(20 * manual_reviews AS DECIMAL(28, 2)) AS review_cost,
    CAST(loss_prevented - review_cost AS DECIMAL(28, 2)) AS net_benefit
FROM fact_orders_enriched
WHERE order_ts IS NOT NULL
GROUP BY month_start
