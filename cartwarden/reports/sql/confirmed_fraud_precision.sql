-- Each band of both models against the findings of manual reviews.
-- uses: latest_reviews, order_outcomes, risk_rank_bands, rescore_saved_fact
SELECT
    model,
    risk_band,
    count(order_id) AS orders,
    count(finding) AS judged_orders,
    count(*) FILTER (finding = 'fraud') AS fraud_orders,
    fraud_orders / nullif(judged_orders, 0) AS confirmed_precision,
    count(*) FILTER (verdicts > 1) AS overturned_orders,
    count(*) FILTER (finding = 'fraud' AND loss_flag = 0) AS fraud_without_loss,
    count(*) FILTER (finding = 'genuine' AND loss_flag = 1) AS genuine_with_loss,
    CAST(coalesce(sum(loss_amount) FILTER (finding = 'fraud'), 0) AS DECIMAL(28, 2)) AS fraud_loss
FROM (SELECT model, unnest(['High', 'Medium', 'Low']) AS risk_band FROM (SELECT unnest(['first', 'second']) AS model))
LEFT JOIN (
    SELECT 'first' AS model, risk_band, order_id FROM risk_rank_bands
    UNION ALL
    SELECT 'second', risk_band, order_id FROM rescore_saved_fact
) USING (model, risk_band)
LEFT JOIN order_outcomes USING (order_id)
LEFT JOIN (
    SELECT order_id, last(verdict ORDER BY decided_ts, row_no) AS finding, count(DISTINCT verdict) AS verdicts
    FROM latest_reviews
    WHERE decided_ts IS NOT NULL AND verdict IN ('fraud', 'genuine')
    GROUP BY order_id
) USING (order_id)
GROUP BY model, risk_band
