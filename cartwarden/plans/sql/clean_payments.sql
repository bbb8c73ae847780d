-- One row per payment attempt, with uniform method and status.
SELECT
    row_no,
    payment_id,
    order_id,
    payment_ts,
    coalesce(lower(payment_method), 'unknown') AS payment_method,
    lower(payment_status) AS payment_status
FROM shop_payments
WHERE row_no IN (
    SELECT min(row_no) FROM shop_payments GROUP BY payment_id, order_id, payment_ts, payment_method, payment_status
)
