-- Bursts of failed card payments per device.
-- uses: clean_payments, orders_joined
WITH failures AS (
    SELECT
        device_id,
        order_id,
        user_id,
        payment_ts,
        lag(payment_ts) OVER (PARTITION BY device_id ORDER BY payment_ts) AS previous_ts
    FROM clean_payments AS p
    JOIN orders_joined USING (order_id)
    WHERE p.payment_method = 'card' AND payment_status = 'failed' AND payment_ts IS NOT NULL AND device_id IS NOT NULL
)
SELECT
    device_id,
    min(payment_ts) AS burst_start,
    max(payment_ts) AS burst_end,
    count(*) AS attempts,
    count(DISTINCT order_id) AS orders,
    count(DISTINCT user_id) AS users
FROM (
    SELECT
        *,
        sum(if(payment_ts < previous_ts + INTERVAL 10 MINUTES, 0, 1)) OVER (PARTITION BY device_id ORDER BY payment_ts)
            AS burst
    FROM failures
)
GROUP BY device_id, burst
HAVING count(*) >= 3
