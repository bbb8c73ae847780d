-- Each week's z-score on four metrics.
-- uses: weekly_risk_trends
SELECT
    week_start,
    metric,
    metric_value,
    CASE
        WHEN count(DISTINCT metric_value) OVER all_weeks < 2 THEN 0
        ELSE (metric_value - avg(metric_value) OVER all_weeks) / stddev_samp(metric_value) OVER all_weeks
    END AS zscore,
    zscore > 2 AS is_spike
FROM (
    SELECT
        week_start,
        refund_rate,
        rto_rate,
        coupon_orders / orders AS coupon_rate,
        payment_failures / orders AS failures_per_order
    FROM weekly_risk_trends
) UNPIVOT (metric_value FOR metric IN (refund_rate, rto_rate, coupon_rate, failures_per_order))
WINDOW all_weeks AS (PARTITION BY metric)
