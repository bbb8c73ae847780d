-- Segments of five dimensions, ranked together.
-- uses: fact_orders_enriched
SELECT
    *,
    CAST(row_number() OVER (ORDER BY refund_loss DESC, dimension, segment) AS INTEGER) AS loss_rank,
    CAST(row_number() OVER (ORDER BY avg_risk_score DESC, dimension, segment) AS INTEGER) AS risk_rank
FROM (
    SELECT
        dimension,
        segment,
        count(*) AS orders,
        CAST(coalesce(sum(net_amount) FILTER (refund_flag = 1), 0) AS DECIMAL(28, 2)) AS refund_loss,
        avg(risk_score) AS avg_risk_score
    FROM (SELECT * REPLACE (new_user_flag::VARCHAR AS new_user_flag) FROM fact_orders_enriched)
        UNPIVOT (segment FOR dimension IN (payment_method, shipping_city_tier, new_user_flag, channel, top_category))
    GROUP BY ALL
)
