-- Rows, repeats, keys and conflicting keys of each raw table.
SELECT
    table_name,
    CAST(sum(copies) AS BIGINT) AS row_count,
    CAST(sum(copies - versions) AS BIGINT) AS repeated_rows,
    count(row_key) AS key_count,
    count(row_key) FILTER (versions > 1) AS conflicting_keys
FROM (
    SELECT
        table_name,
        row_key,
        count(*) AS copies,
        count(DISTINCT json_merge_patch(content, '{"row_no": 0}')) AS versions
    FROM (
        SELECT 'shop_users' AS table_name, user_id::VARCHAR AS row_key, to_json(t) AS content FROM shop_users AS t
        UNION ALL SELECT 'shop_sessions', session_id::VARCHAR, to_json(t) FROM shop_sessions AS t
        UNION ALL SELECT 'shop_orders', order_id::VARCHAR, to_json(t) FROM shop_orders AS t
        UNION ALL SELECT 'shop_order_items', order_id || '/' || product_id, to_json(t) FROM shop_order_items AS t
        UNION ALL SELECT 'shop_payments', payment_id::VARCHAR, to_json(t) FROM shop_payments AS t
        UNION ALL SELECT 'shop_shipments', shipment_id::VARCHAR, to_json(t) FROM shop_shipments AS t
        UNION ALL SELECT 'shop_refunds', refund_id::VARCHAR, to_json(t) FROM shop_refunds AS t
        UNION ALL SELECT 'shop_coupons', coupon_id, to_json(t) FROM shop_coupons AS t
        UNION ALL SELECT 'shop_products', product_id::VARCHAR, to_json(t) FROM shop_products AS t
    )
    GROUP BY table_name, row_key
)
GROUP BY table_name
