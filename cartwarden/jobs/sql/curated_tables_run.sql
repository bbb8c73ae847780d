-- Control totals of the three curated tables.
-- uses: fact_orders_enriched, investigation_queue, fact_user_risk_weekly
SELECT
    'fact_orders_enriched' AS output_name,
    count(*) AS row_count,
    count(DISTINCT order_id) AS key_count,
    count(*) AS order_count,
    CAST(coalesce(sum(risk_score), 0) AS BIGINT) AS score_total
FROM fact_orders_enriched
UNION ALL
SELECT 'investigation_queue', count(*), count(DISTINCT order_id), count(*), CAST(coalesce(sum(risk_score), 0) AS BIGINT)
FROM investigation_queue
UNION ALL
SELECT
    'fact_user_risk_weekly',
    count(*),
    count(DISTINCT (user_id, week_start)),
    CAST(coalesce(sum(orders_count), 0) AS BIGINT),
    CAST(coalesce(sum(round(risk_score_avg * orders_count)), 0) AS BIGINT)
FROM fact_user_risk_weekly
