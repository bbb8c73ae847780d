-- Order KPIs per week, per month and overall.
-- uses: fact_orders_enriched
SELECT
    period_type,
    period,
    count(*) AS orders,
    avg(refund_flag) AS refund_rate,
    CAST(sum(refund_amount) AS DECIMAL(28, 2)) AS refund_amount,
    avg(if(coupon_id <> 'NO_COUPON', 1, 0)) AS coupon_usage_rate,
    avg(coupon_discount_pct) AS avg_discount_pct,
    avg(if(risk_band = 'High', 1, 0)) AS suspicious_rate,
    avg(late_night_order_flag) AS late_night_ratio,
    avg(net_amount) AS avg_order_value
FROM (
    SELECT *, week_start::VARCHAR AS "week", strftime(order_ts, '%Y-%m') AS "month", 'all' AS "all"
    FROM fact_orders_enriched
) UNPIVOT (period FOR period_type IN ("week", "month", "all"))
GROUP BY period_type, period
