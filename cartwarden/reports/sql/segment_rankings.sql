-- The top three segments of six rankings.
-- uses: fact_orders_enriched
WITH segments AS (
    SELECT
        dimension,
        segment,
        count(*) AS orders,
        CAST(coalesce(sum(net_amount), 0) AS DECIMAL(28, 2)) AS net_amount,
        avg(risk_score) AS avg_risk_score
    FROM (
        SELECT net_amount, risk_score, shipping_city_tier, top_category, COLUMNS('^(new_user|cod)_flag')::VARCHAR
        FROM fact_orders_enriched
    ) UNPIVOT (segment FOR dimension IN (shipping_city_tier, new_user_flag, cod_flag, top_category))
    GROUP BY ALL
)
SELECT ranked_by, dimension, segment, CAST(place AS INTEGER) AS segment_rank, orders, net_amount, avg_risk_score
FROM (
    SELECT
        'net_amount' AS ranked_by,
        row_number() OVER (PARTITION BY dimension ORDER BY net_amount DESC, segment) AS place,
        *
    FROM segments
    WHERE dimension <> 'top_category'
    UNION ALL
    SELECT 'avg_risk_score', row_number() OVER (PARTITION BY dimension ORDER BY avg_risk_score DESC, segment), *
    FROM segments
    WHERE dimension <> 'cod_flag'
)
WHERE place <= 3
