-- Orders per pair of first-model and second-model band.
-- uses: orders_joined, risk_rank_bands, rescore_saved_fact
SELECT
    a.risk_band AS first_band,
    b.risk_band AS second_band,
    count(*) AS orders,
    CAST(coalesce(sum(net_amount), 0) AS DECIMAL(28, 2)) AS net_amount,
    count(*) FILTER (loss_flag = 1) AS loss_orders,
    CAST(sum(b.risk_score - a.risk_score) AS BIGINT) AS score_change_total
FROM orders_joined
JOIN risk_rank_bands AS a USING (order_id)
JOIN rescore_saved_fact AS b USING (order_id)
GROUP BY first_band, second_band
