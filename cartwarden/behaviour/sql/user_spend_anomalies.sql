-- Each order against the earlier orders of its account.
-- uses: clean_orders
SELECT
    order_id,
    user_id,
    count(*) OVER past AS prior_orders,
    avg(net_amount) OVER past AS prior_mean,
    CASE
        WHEN min(net_amount) OVER past = max(net_amount) OVER past THEN 0
        ELSE (CAST(net_amount AS DOUBLE) - prior_mean) / stddev_samp(net_amount) OVER past
    END AS zscore,
    abs(zscore) > 2 AS is_anomaly
FROM clean_orders
WHERE user_id IS NOT NULL AND order_ts IS NOT NULL AND net_amount IS NOT NULL
WINDOW past AS (
    PARTITION BY user_id ORDER BY order_ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING
)
QUALIFY prior_orders >= 5
