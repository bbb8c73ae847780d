-- Each pattern per week, beside all orders of that week.
-- uses: pattern_matches, fact_orders_enriched
SELECT
    week_start,
    pattern,
    count(*) FILTER (is_match) AS orders,
    orders / count(*) AS order_share,
    CAST(coalesce(sum(p.net_amount) FILTER (is_match), 0) AS DECIMAL(28, 2)) AS loss_proxy,
    avg(risk_score) FILTER (is_match) AS avg_risk_score,
    avg(risk_score) AS week_risk_score,
    avg(loss_flag) FILTER (is_match) AS loss_rate,
    avg(loss_flag) AS week_loss_rate
FROM pattern_matches AS p
JOIN fact_orders_enriched USING (order_id)
WHERE week_start IS NOT NULL
GROUP BY week_start, pattern
