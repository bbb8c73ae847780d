-- Workload and catch at every score cut-off.
-- uses: order_outcomes, fact_orders_enriched
SELECT
    CAST(cutoff AS INTEGER) AS threshold,
    count(order_id) AS flagged_orders,
    count(*) FILTER (loss_flag = 1) AS loss_orders,
    CAST(coalesce(sum(loss_amount), 0) AS DECIMAL(28, 2)) AS loss_covered,
    CAST(20 * flagged_orders AS DECIMAL(28, 2)) AS review_cost,
    avg(loss_flag) AS loss_precision,
    loss_orders / nullif((SELECT sum(loss_flag) FROM order_outcomes), 0) AS loss_recall,
    count(*) FILTER (loss_flag = 0) / nullif((SELECT sum(1 - loss_flag) FROM order_outcomes), 0) AS false_positive_rate
FROM generate_series(0, 105, 5) AS cutoffs (cutoff)
LEFT JOIN fact_orders_enriched ON risk_score >= cutoff
GROUP BY cutoff
