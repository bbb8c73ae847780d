-- The ingested order table once every row has arrived.
-- uses: clean_orders
SELECT *
FROM clean_orders
JOIN (SELECT order_id, min(row_no) AS first_row_no, count(*) AS times_received FROM shop_orders GROUP BY order_id)
    USING (order_id)
