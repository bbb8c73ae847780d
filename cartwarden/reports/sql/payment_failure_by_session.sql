-- Payment failures per checkout session.
-- uses: clean_payments, clean_orders
SELECT
    session_id,
    count(DISTINCT order_id) AS orders,
    count(*) AS attempts,
    count(*) FILTER (failed = 1) AS failed_attempts,
    avg(failed) AS failure_rate,
    count(DISTINCT payment_method) AS methods_tried,
    max(order_rate) AS max_order_failure_rate
FROM (
    SELECT *, if(payment_status = 'failed', 1, 0) AS failed, avg(failed) OVER (PARTITION BY order_id) AS order_rate
    FROM clean_payments
)
JOIN clean_orders USING (order_id)
WHERE session_id IS NOT NULL
GROUP BY session_id
