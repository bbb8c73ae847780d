-- The third failure of every run of failures of an account.
-- uses: clean_payments, clean_orders
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY row_no) AS alert_no
FROM (
    SELECT row_no, user_id, order_id, payment_ts, lag(row_no, 2) OVER arrival AS run_start_row_no
    FROM clean_payments
    JOIN clean_orders USING (order_id)
    WHERE user_id IS NOT NULL
    WINDOW arrival AS (PARTITION BY user_id ORDER BY row_no)
    QUALIFY count(*) FILTER (payment_status = 'failed') OVER (arrival ROWS 2 PRECEDING) = 3
        AND lag(payment_status, 3) OVER arrival IS DISTINCT FROM 'failed'
)
