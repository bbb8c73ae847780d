-- Each day's twenty riskiest orders.
-- uses: clean_orders, risk_rank_bands
SELECT
    CAST(order_ts AS DATE) AS order_date,
    CAST(row_number() OVER (same_day ORDER BY risk_score DESC, net_amount DESC NULLS LAST, order_id) AS INTEGER)
        AS priority,
    order_id,
    risk_score,
    risk_band,
    net_amount,
    count(*) OVER same_day AS day_orders
FROM clean_orders
JOIN risk_rank_bands USING (order_id)
WHERE order_ts IS NOT NULL
WINDOW same_day AS (PARTITION BY CAST(order_ts AS DATE))
QUALIFY priority <= 20
