-- Loss rates after ten steps of averaging over devices.
-- uses: account_devices, orders_joined
WITH RECURSIVE spread AS (
    SELECT 0 AS step, user_id, coalesce(rate, 0) AS own_loss_rate, coalesce(rate, 0) AS risk
    FROM (SELECT DISTINCT user_id FROM account_devices)
    LEFT JOIN (SELECT user_id, avg(loss_flag) AS rate FROM orders_joined GROUP BY user_id) USING (user_id)
    UNION ALL
    SELECT step + 1, user_id, own_loss_rate, (own_loss_rate + avg(device_risk)) / 2
    FROM (
        SELECT *, avg(risk) OVER (PARTITION BY device_id) AS device_risk
        FROM spread
        JOIN account_devices USING (user_id)
        WHERE step < 10
    )
    GROUP BY step, user_id, own_loss_rate
)
SELECT user_id, own_loss_rate, risk AS propagated_risk FROM spread WHERE step = 10
