-- Precision and recall of each band of both models.
-- uses: order_outcomes, risk_rank_bands, rescore_saved_fact
SELECT
    model,
    risk_band,
    count(order_id) AS orders,
    count(*) FILTER (loss_flag = 1) AS loss_orders,
    CAST(coalesce(sum(loss_amount), 0) AS DECIMAL(28, 2)) AS loss_amount,
    avg(loss_flag) AS loss_precision,
    loss_orders / nullif((SELECT sum(loss_flag) FROM order_outcomes), 0) AS loss_recall
FROM (SELECT model, unnest(['High', 'Medium', 'Low']) AS risk_band FROM (SELECT unnest(['first', 'second']) AS model))
LEFT JOIN (
    SELECT 'first' AS model, risk_band, order_id FROM risk_rank_bands
    UNION ALL
    SELECT 'second', risk_band, order_id FROM rescore_saved_fact
) USING (model, risk_band)
LEFT JOIN order_outcomes USING (order_id)
GROUP BY model, risk_band
