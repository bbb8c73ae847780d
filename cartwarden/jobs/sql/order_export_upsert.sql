-- The winning version of every order, stored or exported.
-- uses: clean_orders, order_export_ingest
SELECT
    order_id,
    user_id,
    session_id,
    order_ts,
    coupon_id,
    gross_amount,
    discount_amount,
    TRY_CAST(CAST(gross_amount AS DECIMAL(28, 2)) - discount_amount AS DECIMAL(18, 2)) AS net_amount,
    shipping_pincode,
    CASE
        WHEN order_id NOT IN (SELECT order_id FROM clean_orders) THEN 'inserted'
        WHEN row_no IS NOT NULL THEN 'updated'
        ELSE 'kept'
    END AS origin
FROM (FROM clean_orders UNION ALL BY NAME FROM order_export_ingest WHERE status = 'accepted')
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_ts DESC NULLS FIRST, row_no DESC NULLS LAST) = 1
