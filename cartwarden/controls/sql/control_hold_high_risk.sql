-- The weekly effect of holding High orders.
-- uses: fact_orders_enriched
SELECT
    coalesce(week_start::VARCHAR, 'missing') AS week,
    count(*) FILTER (risk_band = 'High') AS orders_affected,
    CAST(coalesce(sum(net_amount) FILTER (risk_band = 'High'), 0) AS DECIMAL(28, 2)) AS amount_affected,
    CAST(coalesce(sum(loss_amount) FILTER (risk_band = 'High'), 0) AS DECIMAL(28, 2)) AS loss_covered,
    count(*) FILTER (risk_band = 'High' AND loss_flag = 0) AS no_loss_orders,
    orders_affected / count(*) AS affected_share,
    CAST(loss_covered AS DOUBLE) / nullif(sum(loss_amount), 0) AS loss_share
FROM fact_orders_enriched
GROUP BY week_start
