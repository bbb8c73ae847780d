-- Loss, exposure, three scenarios and review cost over the whole period.
-- uses: fact_orders_enriched
SELECT
    CAST(coalesce(sum(net_amount) FILTER (refund_flag = 1), 0) AS DECIMAL(28, 2)) AS refund_loss,
    CAST(coalesce(sum(net_amount) FILTER (risk_band = 'High'), 0) AS DECIMAL(28, 2)) AS high_risk_exposure,
    CAST(round(high_risk_exposure * 0.2, 2) AS DECIMAL(28, 2)) AS worst_case,
    CAST(round(high_risk_exposure * 0.4, 2) AS DECIMAL(28, 2)) AS base_case,
    CAST(round(high_risk_exposure * 0.6, 2) AS DECIMAL(28, 2)) AS best_case,
    count(*) FILTER (risk_band = 'High') AS manual_reviews,
    CAST(20 * manual_reviews AS DECIMAL(28, 2)) AS operational_cost
FROM fact_orders_enriched
