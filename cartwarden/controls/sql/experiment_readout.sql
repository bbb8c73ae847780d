-- Each trial against its target and guardrail.
-- uses: experiment_arm_metrics
WITH arms AS (
    SELECT
        experiment,
        arm,
        CASE experiment
            WHEN 'hold_high_risk' THEN loss_amount::DOUBLE / members
            WHEN 'cod_otp' THEN cod_rto / nullif(cod_shipped, 0)
            WHEN 'coupon_cap' THEN coupon_refund_loss::DOUBLE / members
            WHEN 'payment_block' THEN failure_cluster_orders / members
            WHEN 'device_verification' THEN device_cluster_loss::DOUBLE / members
        END AS metric,
        CASE
            WHEN experiment IN ('hold_high_risk', 'device_verification') THEN converted_sessions / nullif(sessions, 0)
            WHEN experiment IN ('cod_otp', 'coupon_cap') THEN gross_revenue::DOUBLE / members
        END AS guardrail
    FROM experiment_arm_metrics
)
SELECT
    trials.experiment,
    c.metric AS control_metric,
    t.metric AS treatment_metric,
    t.metric / nullif(c.metric, 0) AS metric_ratio,
    t.guardrail / nullif(c.guardrail, 0) AS guardrail_ratio,
    round(metric_ratio, 9) <= 1 - target AS target_met,
    round(guardrail_ratio, 9) >= 1 - allowed_drop AS guardrail_met
FROM (
    VALUES
        ('hold_high_risk', 0.25, 0.05),
        ('cod_otp', 0.20, 0.03),
        ('coupon_cap', 0.30, 0.05),
        ('payment_block', 0.40, NULL),
        ('device_verification', 0.25, NULL)
) AS trials (experiment, target, allowed_drop)
LEFT JOIN arms AS c ON c.experiment = trials.experiment AND c.arm = 'control'
LEFT JOIN arms AS t ON t.experiment = trials.experiment AND t.arm = 'treatment'
