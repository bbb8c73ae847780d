-- Totals of each trial arm.
-- uses: member_activity
SELECT
    experiment,
    arm,
    count(*) AS members,
    sum(sessions)::BIGINT AS sessions,
    sum(converted_sessions)::BIGINT AS converted_sessions,
    sum(orders)::BIGINT AS orders,
    sum(gross_revenue)::DECIMAL(28, 2) AS gross_revenue,
    sum(loss_amount)::DECIMAL(28, 2) AS loss_amount,
    sum(cod_shipped)::BIGINT AS cod_shipped,
    sum(cod_rto)::BIGINT AS cod_rto,
    sum(coupon_refund_loss)::DECIMAL(28, 2) AS coupon_refund_loss,
    sum(failure_cluster_orders)::BIGINT AS failure_cluster_orders,
    sum(device_cluster_loss)::DECIMAL(28, 2) AS device_cluster_loss
FROM member_activity
GROUP BY experiment, arm
