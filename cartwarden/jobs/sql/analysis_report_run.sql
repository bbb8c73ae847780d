-- The report's headline counts.
-- uses: fact_orders_enriched, fraud_pattern_summary
SELECT section, item, orders, CAST(coalesce(amount, 0) AS DECIMAL(28, 2)) AS net_amount
FROM (
    SELECT 'week' AS section, week_start::VARCHAR AS item, count(*) AS orders, sum(net_amount) AS amount
    FROM fact_orders_enriched WHERE week_start IS NOT NULL GROUP BY week_start
    UNION ALL
    SELECT 'pattern', pattern, orders, loss_proxy FROM fraud_pattern_summary
    UNION ALL
    SELECT 'risk_band', risk_band, count(*), sum(net_amount) FROM fact_orders_enriched GROUP BY risk_band
    UNION ALL
    SELECT 'high_discount_flag', high_discount_flag::VARCHAR, count(*), sum(net_amount)
    FROM fact_orders_enriched GROUP BY high_discount_flag
    UNION ALL
    SELECT 'impact', 'refunded', count(*), sum(net_amount) FROM fact_orders_enriched WHERE refund_flag = 1
    UNION ALL
    SELECT 'impact', 'high_risk', count(*), sum(net_amount) FROM fact_orders_enriched WHERE risk_band = 'High'
)
