-- 95% intervals for the ratios of each trial, from each member's residual against their arm's rate.
-- uses: member_activity
WITH terms AS (
    SELECT
        experiment,
        arm,
        'metric' AS measure,
        CASE experiment
            WHEN 'hold_high_risk' THEN loss_amount
            WHEN 'cod_otp' THEN cod_rto
            WHEN 'coupon_cap' THEN coupon_refund_loss
            WHEN 'payment_block' THEN failure_cluster_orders
            WHEN 'device_verification' THEN device_cluster_loss
        END::DOUBLE AS y,
        if(experiment = 'cod_otp', cod_shipped, 1) AS x
    FROM member_activity
    UNION ALL
    SELECT experiment, arm, 'guardrail', converted_sessions, sessions
    FROM member_activity WHERE experiment IN ('hold_high_risk', 'device_verification')
    UNION ALL
    SELECT experiment, arm, 'guardrail', gross_revenue, 1
    FROM member_activity WHERE experiment IN ('cod_otp', 'coupon_cap')
),
arms AS (
    SELECT experiment, arm, measure, rate, var_samp(y - rate * x) * count(*) / nullif(sum(y) ^ 2, 0) AS log_variance
    FROM (
        SELECT *, sum(y) OVER same_arm / nullif(sum(x) OVER same_arm, 0) AS rate
        FROM terms
        WHERE y IS NOT NULL
        WINDOW same_arm AS (PARTITION BY experiment, arm, measure)
    )
    GROUP BY ALL
)
SELECT
    experiment,
    measure,
    t.rate / nullif(c.rate, 0) AS ratio,
    ratio * exp(-1.959963984540054 * sqrt(t.log_variance + c.log_variance)) AS ratio_low,
    ratio * exp(1.959963984540054 * sqrt(t.log_variance + c.log_variance)) AS ratio_high,
    1 NOT BETWEEN ratio_low AND ratio_high AS is_significant
FROM (FROM arms WHERE arm = 'control') AS c
FULL JOIN (FROM arms WHERE arm = 'treatment') AS t USING (experiment, measure)
