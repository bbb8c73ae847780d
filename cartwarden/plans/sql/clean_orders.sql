-- The first row of each order.
-- uses: typed_order_rows
SELECT * EXCLUDE (row_no)
FROM typed_order_rows
QUALIFY row_no = min(row_no) OVER (PARTITION BY order_id)
