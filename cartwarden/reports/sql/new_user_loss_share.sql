-- Orders and losses of new and returning accounts.
-- uses: order_risk_signals, order_outcomes
SELECT
    if(new_user_flag = 1, 'new', 'returning') AS user_type,
    count(*) AS orders,
    count(*) FILTER (loss_flag = 1) AS loss_orders,
    CAST(sum(o.loss_amount) AS DECIMAL(28, 2)) AS loss_amount,
    avg(loss_flag) AS loss_order_rate,
    count(*) / sum(count(*)) OVER () AS order_share,
    CAST(sum(o.loss_amount) AS DOUBLE) / nullif(sum(sum(o.loss_amount)) OVER (), 0) AS loss_share
FROM order_risk_signals
JOIN order_outcomes AS o USING (order_id)
GROUP BY user_type
