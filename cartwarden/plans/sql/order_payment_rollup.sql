-- Attempts, failures and last method of each order.
-- uses: clean_payments
SELECT
    order_id,
    count(*) AS attempt_count,
    count(*) FILTER (payment_status = 'failed') AS payment_fail_count_before_success,
    last(payment_method ORDER BY row_no) AS payment_method
FROM clean_payments
WHERE order_id IS NOT NULL
GROUP BY order_id
