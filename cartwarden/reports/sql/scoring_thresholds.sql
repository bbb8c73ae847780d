-- Exact quantiles of quantity, amount and score.
-- uses: fact_orders_enriched
SELECT measure, unnest([50, 70, 90, 95]) AS "percent", value_count, unnest(cuts) AS threshold
FROM (
    SELECT measure, count(amount) AS value_count, quantile_cont(amount, [0.5, 0.7, 0.9, 0.95]) AS cuts
    FROM (SELECT COLUMNS('^(total_qty|net_amount|risk_score)$')::DOUBLE FROM fact_orders_enriched)
        UNPIVOT INCLUDE NULLS (amount FOR measure IN (total_qty, net_amount, risk_score))
    GROUP BY measure
)
