-- Null and dangling foreign keys.
SELECT
    table_name,
    column_name,
    count(*) AS row_count,
    count(*) - count(target) AS null_rows,
    count(target) FILTER (NOT known) AS orphan_rows,
    count(DISTINCT target) FILTER (NOT known) AS orphan_keys
FROM (
    SELECT 'shop_sessions', 'user_id', user_id::VARCHAR, user_id IN (SELECT user_id FROM shop_users) FROM shop_sessions
    UNION ALL
    SELECT 'shop_orders', 'user_id', user_id::VARCHAR, user_id IN (SELECT user_id FROM shop_users) FROM shop_orders
    UNION ALL
    SELECT 'shop_orders', 'session_id', session_id::VARCHAR, session_id IN (SELECT session_id FROM shop_sessions)
    FROM shop_orders
    UNION ALL
    SELECT 'shop_orders', 'coupon_id', coupon_id, coupon_id IN (SELECT coupon_id FROM shop_coupons) FROM shop_orders
    UNION ALL
    SELECT 'shop_order_items', 'product_id', product_id::VARCHAR, product_id IN (SELECT product_id FROM shop_products)
    FROM shop_order_items
    UNION ALL
    SELECT source, 'order_id', order_id::VARCHAR, order_id IN (SELECT order_id FROM shop_orders)
    FROM (
        SELECT 'shop_order_items' AS source, order_id FROM shop_order_items
        UNION ALL SELECT 'shop_payments', order_id FROM shop_payments
        UNION ALL SELECT 'shop_shipments', order_id FROM shop_shipments
        UNION ALL SELECT 'shop_refunds', order_id FROM shop_refunds
    )
) AS links (table_name, column_name, target, known)
GROUP BY table_name, column_name
