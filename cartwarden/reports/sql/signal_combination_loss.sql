-- Frequent sets of signals, found by growing each order's sets one signal at a time.
-- uses: order_risk_signals, order_outcomes
WITH RECURSIVE fired_signals AS (
    SELECT order_id, signal
    FROM order_risk_signals UNPIVOT (fired FOR signal IN (COLUMNS(* EXCLUDE (order_id))))
    WHERE fired = 1
),
signal_sets AS (
    SELECT order_id, signal AS signals, signal AS last_signal, 1 AS set_size FROM fired_signals
    UNION ALL
    SELECT s.order_id, signals || '+' || signal, signal, set_size + 1
    FROM signal_sets AS s
    JOIN fired_signals AS f ON f.order_id = s.order_id AND f.signal > s.last_signal
)
SELECT
    signals,
    set_size,
    count(*) AS orders,
    count(*) FILTER (loss_flag = 1) AS loss_orders,
    avg(loss_flag) / nullif((SELECT avg(loss_flag) FROM order_outcomes), 0) AS lift
FROM signal_sets
JOIN order_outcomes USING (order_id)
WHERE set_size >= 2
GROUP BY signals, set_size
HAVING 200 * count(*) >= (SELECT count(*) FROM order_outcomes)
