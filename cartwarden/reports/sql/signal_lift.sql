-- How well each signal predicts a loss.
-- uses: order_risk_signals, order_outcomes
SELECT
    signal,
    count(*) FILTER (fired = 1) AS fired_orders,
    count(*) FILTER (fired = 1 AND loss_flag = 1) AS loss_orders,
    avg(fired) AS support,
    avg(loss_flag) FILTER (fired = 1) AS loss_precision,
    avg(fired) FILTER (loss_flag = 1) AS loss_recall,
    loss_precision / nullif(avg(loss_flag), 0) AS lift
FROM (FROM order_risk_signals UNPIVOT (fired FOR signal IN (COLUMNS(* EXCLUDE (order_id)))))
JOIN order_outcomes USING (order_id)
GROUP BY signal
