-- What each member did during their trial.
-- uses: clean_orders, trial_members, clean_sessions, orders_joined
SELECT *
FROM (
    SELECT
        experiment,
        arm,
        m.user_id,
        count(session_id) AS sessions,
        count(*) FILTER (session_id IN (SELECT session_id FROM clean_orders)) AS converted_sessions
    FROM trial_members AS m
    LEFT JOIN clean_sessions AS s ON s.user_id = m.user_id AND session_ts::DATE BETWEEN m.start_date AND m.end_date
    GROUP BY experiment, arm, m.user_id
)
JOIN (
    SELECT
        experiment,
        arm,
        m.user_id,
        count(order_id) AS orders,
        coalesce(sum(gross_amount), 0) AS gross_revenue,
        coalesce(sum(o.loss_amount), 0) AS loss_amount,
        count(*) FILTER (payment_method = 'cod' AND shipped_flag = 1) AS cod_shipped,
        count(*) FILTER (payment_method = 'cod' AND rto_flag = 1) AS cod_rto,
        coalesce(sum(refund_amount) FILTER (coupon_id <> 'NO_COUPON'), 0) AS coupon_refund_loss,
        count(*) FILTER (payment_fail_count_before_success > 2) AS failure_cluster_orders,
        coalesce(sum(o.loss_amount) FILTER (device_reuse_count > 3), 0) AS device_cluster_loss
    FROM trial_members AS m
    LEFT JOIN orders_joined AS o ON o.user_id = m.user_id AND order_ts::DATE BETWEEN m.start_date AND m.end_date
    GROUP BY experiment, arm, m.user_id
) USING (experiment, arm, user_id)
