-- Orders with an attempt after three failures in a row.
-- uses: clean_payments, orders_joined
WITH blocks AS (
    SELECT order_id, min(row_no) AS block_row_no
    FROM (
        FROM clean_payments
        QUALIFY count(*) FILTER (payment_status = 'failed')
            OVER (PARTITION BY order_id ORDER BY row_no ROWS 2 PRECEDING) = 3
    )
    GROUP BY order_id
)
SELECT
    order_id,
    block_row_no,
    count(*) AS attempts_blocked,
    count(*) FILTER (payment_status = 'success') > 0 AS success_blocked,
    net_amount,
    loss_amount
FROM blocks
JOIN clean_payments USING (order_id)
JOIN orders_joined USING (order_id)
WHERE row_no > block_row_no
GROUP BY ALL
